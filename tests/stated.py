"""Maps jobs whose output can be expressed in plain SQL to their reference queries."""

from parceltide.plans import (
    live,
    live_sql,
    store,
    transport,
    transport_sql,
    views,
)

STREAMING_JOBS = {
    transport.ingest_order_placed: transport_sql.INGESTED_ORDERS,
    transport.ingest_shipment_created: transport_sql.INGESTED_SHIPMENTS,
    transport.ingest_delivery_update: transport_sql.INGESTED_SCANS,
    transport.ingest_seller_activity: transport_sql.INGESTED_ACTIVITY,
    live.live_views_from_log: live_sql.DAILY_TOTALS_FROM_LOG,
    live.replay_with_wide_lag: live_sql.DAILY_TOTALS_BY_MODE,
    live.backfill_late_events: live_sql.BACKFILL_CHANGES,
    live.live_fault_drill: live_sql.DRILLED_DAILY_TOTALS,
    live.live_lag_switch: live_sql.AUDIT_ACROSS_LAGS,
    live.stream_fulfillment_sla: live_sql.LIVE_FULFILLMENT_SLA,
    live.stream_seller_health: live_sql.LIVE_SELLER_HEALTH,
    live.stream_seller_alerts: live_sql.LIVE_SELLER_ALERTS,
    live.stream_late_shipments: live_sql.LIVE_LATE_SHIPMENTS,
    live.stream_zone_status: live_sql.LIVE_ZONE_STATUS,
    live.stream_shipment_status: live_sql.SHIPMENT_STATUS,
    live.stream_zone_blackout: live_sql.ARRIVAL_BLACKOUT,
    live.stream_unshipped_alerts: live_sql.UNSHIPPED_ALERTS,
    live.stream_sla_closed_windows: live_sql.CLOSED_SLA_WINDOWS,
}
