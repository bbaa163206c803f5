"""Incremental updates to each view's table for one micro-batch.

After every batch, each table matches its batch view computed over all admitted rows, but only
the rows affected by the batch are recomputed and written.

Health, alerts and zones cannot change behind the watermark, so their cost does not grow with
history. An order and its scans or shipments can be arbitrarily far apart in time, and Spark's
stream-stream outer joins require a time bound. The SLA and late shipment views therefore look up
the batch's order ids in the event log: see :func:`parceltide.streaming.event_log.build_order_id_filter`.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from parceltide.domain import (
    ACTIVITY_TOPIC,
    HEALTH_WINDOW,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    SLA_KEY,
    ZONE_WINDOW,
)
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import floor_micros, shift_micros
from parceltide.operators import views
from parceltide.operators.broadcast import collect_min_timestamp
from parceltide.operators.dedup import first_per_key
from parceltide.operators.deliveries import IS_DELIVERY, match_deliveries
from parceltide.session import cached
from parceltide.sources.tables import KeyedTable
from parceltide.streaming.event_log import EventLog, build_order_id_filter

# Callback that writes upserts and tombstones to a view's table under the batch id.
WriteFn = Callable[[DataFrame], object]


def _read_order_history(
    log: EventLog, topic: str, batch_id: int, *key_dfs: DataFrame
) -> DataFrame:
    """Return the topic's previously admitted rows for the order ids in ``key_dfs``, which are subsets of the batch."""
    return build_order_id_filter(
        list(key_dfs), log.table.committed(batch_id).row_count
    )(log.admitted_before(topic, batch_id))


def _apply_increments(
    increments: DataFrame, stored_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the increments to the stored totals, returning only the keys that have increments."""
    sum_exprs = {
        name: f"sum({name})" for name in increments.columns if name not in keys
    }
    return (
        increments.selectExpr("*", "true AS _touched")
        .union(stored_totals.selectExpr(*increments.columns, "false"))
        .groupBy(*keys)
        .agg(*aliased_columns(**sum_exprs, _touched="bool_or(_touched)"))
        .filter("_touched")
        .drop("_touched")
    )


def _with_tombstones(
    upserts: DataFrame, delete_candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``upserts`` plus a tombstone for each key in ``delete_candidates`` that is not being upserted."""
    changes = upserts.selectExpr("*", "false AS _deleted").unionByName(
        delete_candidates.selectExpr("*", "true AS _deleted")
    )
    return first_per_key(changes, keys, ["_deleted"])


def first_open_window(
    log: EventLog, topic: str, batch_id: int, window: timedelta
) -> int | None:
    """Return the start of the earliest window the batch can change, or ``None`` if there is no lower bound."""
    return floor_micros(log.admitted_from(topic, batch_id), window)


def revise_sla(log: EventLog, table: KeyedTable, batch_id: int, write: WriteFn) -> None:
    """Update the SLA totals by adding the affected orders' current contributions and retracting their previous ones."""
    new_orders = views.filter_eligible_orders(log.admitted_in(ORDERS_TOPIC, batch_id))
    new_deliveries = log.admitted_in(SCANS_TOPIC, batch_id).filter(IS_DELIVERY)
    if not table.latest():
        write(
            views.sla_from_totals(
                views.aggregate_sla_totals(new_orders, new_deliveries)
            )
        )
        return

    def build_signed_rows(
        new_df: DataFrame, old_df: DataFrame, *columns: str
    ) -> DataFrame:
        return new_df.selectExpr(*columns, "1 AS sign").union(
            old_df.selectExpr(*columns, "explode(array(1, -1))")
        )

    old_orders = views.filter_eligible_orders(
        _read_order_history(log, ORDERS_TOPIC, batch_id, new_deliveries)
    )
    old_deliveries = _read_order_history(
        log, SCANS_TOPIC, batch_id, new_orders, new_deliveries
    ).filter(IS_DELIVERY)
    with (
        cached(
            build_signed_rows(
                new_orders, old_orders, "order_id", "sla_deadline_at", *SLA_KEY
            )
        ) as orders,
        cached(
            build_signed_rows(
                new_deliveries,
                old_deliveries,
                "order_id",
                "scanned_at",
                "is_final",
                "status",
            )
        ) as scans,
    ):
        matched = match_deliveries(orders, scans, within=["sign"])
        with cached(
            matched.groupBy(*SLA_KEY).agg(*views.sla_agg_exprs("sign"))
        ) as increments:
            # This also materializes the cache, so Spark knows the size and can broadcast a small key set.
            min_window_start = collect_min_timestamp(increments, "window_start")
            totals = _apply_increments(
                increments,
                table.read(since=min_window_start, matching=increments),
                SLA_KEY,
            )
            write(views.sla_from_totals(totals))


def revise_late_shipments(
    log: EventLog, table: KeyedTable, batch_id: int, write: WriteFn
) -> None:
    """Recompute alerts for the affected orders and retract missing-shipment alerts that no longer apply."""
    new_orders = log.admitted_in(ORDERS_TOPIC, batch_id)
    new_shipments = log.admitted_in(SHIPMENTS_TOPIC, batch_id)
    if not table.latest():
        write(views.distinct_late_shipments(new_orders, new_shipments))
        return
    order_columns, shipment_columns = views.ALERT_INPUT_COLUMNS
    old_orders = _read_order_history(
        log, ORDERS_TOPIC, batch_id, new_shipments
    ).selectExpr(*order_columns)
    old_shipments = _read_order_history(
        log, SHIPMENTS_TOPIC, batch_id, new_orders, new_shipments
    )
    shipments = new_shipments.union(old_shipments).selectExpr(*shipment_columns)
    with cached(old_orders), cached(shipments):
        alerts = views.shipment_alerts(
            new_orders.selectExpr(*order_columns).union(old_orders), shipments
        )
        changes = _with_tombstones(
            alerts, views.build_missing_shipment_alerts(old_orders), alerts.columns
        )
        write(views.explode_alert_windows(changes))


def revise_health(
    log: EventLog, table: KeyedTable, batch_id: int, write: WriteFn
) -> None:
    """Add the batch's activity to the seller health totals of the open hourly windows."""
    totals = views.health_totals(log.admitted_in(ACTIVITY_TOPIC, batch_id))
    if table.latest():
        stored_totals = table.read(
            since=first_open_window(log, ACTIVITY_TOPIC, batch_id, HEALTH_WINDOW)
        )
        totals = _apply_increments(totals, stored_totals, table.keys)
    write(views.health_from_totals(totals))


def revise_zones(
    log: EventLog, table: KeyedTable, batch_id: int, write: WriteFn
) -> None:
    """Add the batch's final scans to the zone totals of the open windows."""
    totals = views.zone_totals(log.admitted_in(SCANS_TOPIC, batch_id))
    if table.latest():
        stored_totals = table.read(
            since=first_open_window(log, SCANS_TOPIC, batch_id, ZONE_WINDOW)
        )
        totals = _apply_increments(totals, stored_totals, table.keys)
    write(views.zone_from_totals(totals))


def recompute_alerts(
    health_table: KeyedTable,
    table: KeyedTable,
    changed_from: int | None,
    write: WriteFn,
) -> None:
    """Recompute seller alerts for the hours starting at or after ``changed_from``, and delete stale alerts."""
    alerts = views.seller_alerts(
        health_table.read(since=shift_micros(changed_from, -HEALTH_WINDOW))
    )
    if table.latest():
        alerts = _with_tombstones(
            alerts,
            table.read(since=shift_micros(changed_from, HEALTH_WINDOW)),
            table.keys,
        )
    write(alerts)
