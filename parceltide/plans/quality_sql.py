"""DuckDB SQL for the expected results of :mod:`parceltide.plans.quality`."""

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    TOPICS,
)
from parceltide.plans.common_sql import latest_sla_rows, day, union_by_name
from parceltide.schemas import EVENT_SCHEMAS, SLA_WRITE_TABLES


def _count_violations(
    table: str,
    rules: dict[str, str],
    label_column: str = "topic",
    relation: str | None = None,
) -> str:
    return "SELECT * FROM " + union_by_name(
        f"""SELECT '{table}' AS {label_column}, '{rule}' AS rule, count(*) AS rows_checked,
                   count(*) FILTER (({predicate}) IS NOT TRUE) AS violations FROM {relation or table}"""
        for rule, predicate in rules.items()
    )


ENVELOPE_VIOLATIONS = "SELECT * FROM " + union_by_name(
    _count_violations(
        topic,
        {
            **{
                name: f"{name} IS NOT NULL"
                for name in (
                    "event_id",
                    "produced_at",
                    "event_time",
                    "is_injected_fault",
                )
            },
            "event_type": f"event_type = '{topic}'",
            "event_version": "event_version = '1.0'",
            "fault_type": "coalesce(fault_type IN ('late_arrival', 'duplicate', 'null_field', 'requeue'), true)",
        },
    )
    for topic in TOPICS
)

_SLA_HOURS = """CASE product_category WHEN 'bed_bath_table' THEN 168 WHEN 'health_beauty' THEN 120
    WHEN 'sports_leisure' THEN 144 WHEN 'computers_accessories' THEN 96 WHEN 'furniture_decor' THEN 192 END"""

ORDER_VIOLATIONS = _count_violations(
    ORDERS_TOPIC,
    {
        "product_category": f"{_SLA_HOURS} IS NOT NULL",
        "sla_deadline_at": f"sla_deadline_at = event_time + to_hours({_SLA_HOURS})",
        "payment_type": "payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card')",
        "order_item_count": "order_item_count >= 1",
        "payment_value_brl": "payment_value_brl > 0",
        "state_code": "length(state_code) = 2",
    },
)

_SHIPMENT_RULES = {
    "carrier_code": "carrier_code IN ('CORREIOS', 'JADLOG', 'TOTAL', 'AZUL_CARGO')",
    "days_to_pickup": "days_to_pickup >= 0",
    "estimated_delivery_at": "estimated_delivery_at > actual_pickup_at",
}
_SCAN_RULES = {
    "status": "status IN ('in_transit', 'out_for_delivery', 'delivered', 'failed_attempt', 'returned')",
    "is_final": "is_final = coalesce(status IN ('delivered', 'returned'), false)",
    "delivery_zone": "regexp_full_match(delivery_zone, '[0-9]{3}')",
    "scanned_at": "scanned_at IS NOT NULL",
}
SHIPPING_VIOLATIONS = f"{_count_violations(SHIPMENTS_TOPIC, _SHIPMENT_RULES)} UNION ALL {_count_violations(SCANS_TOPIC, _SCAN_RULES)}"

ACTIVITY_VIOLATIONS = _count_violations(
    ACTIVITY_TOPIC,
    {
        "unknown_type": "activity_type IN ('listing_created', 'listing_updated', 'response_sent', 'review_replied')",
        "missing_score": "(activity_type = 'review_replied' AND review_score IS NULL) IS NOT TRUE",
        "score_out_of_range": "(activity_type = 'review_replied' AND review_score NOT BETWEEN 1 AND 5) IS NOT TRUE",
        "stray_score": "activity_type = 'review_replied' OR review_score IS NULL",
    },
)

_SLA_TABLE_RULES = {
    "counts": "within_sla_count + breached_sla_count <= orders_placed_count",
    "percentage": "sla_compliance_pct BETWEEN 0 AND 100",
    "window": "window_end = window_start + INTERVAL 5 MINUTE",
}
SLA_TABLE_VIOLATIONS = "SELECT * FROM " + union_by_name(
    _count_violations(name, _SLA_TABLE_RULES, "table_name", latest_sla_rows(name))
    for name in SLA_WRITE_TABLES
)

_REFERENCES = (
    (SHIPMENTS_TOPIC, ORDERS_TOPIC, "order", "seller"),
    (SCANS_TOPIC, SHIPMENTS_TOPIC, "shipment", "order"),
)
BROKEN_REFERENCES = "SELECT * FROM " + union_by_name(
    f"""SELECT DISTINCT '{child_table}' AS topic, record_id, event_id, {parent_entity}_id AS parent_id,
               CASE WHEN EXISTS (FROM {parent_table} p WHERE p.{parent_entity}_id = c.{parent_entity}_id)
                    THEN '{denormalized_entity}_mismatch' ELSE 'unknown_{parent_entity}' END AS problem
        FROM {child_table} c
        WHERE NOT EXISTS (FROM {parent_table} p WHERE p.{parent_entity}_id = c.{parent_entity}_id AND p.{denormalized_entity}_id = c.{denormalized_entity}_id)"""
    for child_table, parent_table, parent_entity, denormalized_entity in _REFERENCES
)

LOG_MOMENTS = "SELECT * FROM " + union_by_name(
    f"""SELECT '{measure}' AS measure, count(used) AS rows_used, count(*) - count(used) AS rows_skipped,
               avg(ln(used)) AS log_mean, stddev_pop(ln(used)) AS log_stddev
        FROM (SELECT CASE WHEN {value_expr} > 0 THEN {value_expr} END AS used FROM {table})"""
    for measure, table, value_expr in (
        ("payment_cents", ORDERS_TOPIC, "100 * payment_value_brl::DOUBLE"),
        (
            "promised_days",
            SHIPMENTS_TOPIC,
            "(epoch_us(estimated_delivery_at) - epoch_us(actual_pickup_at)) / 86400e6",
        ),
    )
)

TOP_SELLER_SHARE = """
    WITH sellers AS (
        SELECT count(*) AS placed,
               row_number() OVER (ORDER BY count(*) DESC) <= greatest(count(*) OVER () // 10, 1) AS is_top
        FROM order_placed WHERE seller_id IS NOT NULL GROUP BY seller_id)
    SELECT count(*) AS seller_count, count(*) FILTER (is_top) AS top_seller_count,
           coalesce(sum(placed) FILTER (is_top), 0)::BIGINT AS top_orders,
           coalesce(sum(placed), 0)::BIGINT AS total_orders, top_orders / nullif(total_orders, 0) AS top_share
    FROM sellers"""

_CANONICAL_EXPRS = {
    "timestamp": "epoch_us({0})",
    "decimal(18,2)": "({0}::DECIMAL(30, 2) * 100)::HUGEINT",
    "double": "CASE WHEN abs({0}) <= 1e9 THEN floor(10 * {0} + 0.5)::BIGINT END",
}


def _canonical_row_string(topic: str) -> str:
    field_exprs = (
        _CANONICAL_EXPRS.get(field.dataType.simpleString(), "{0}").format(field.name)
        for field in EVENT_SCHEMAS[topic]
    )
    return " || chr(31) || ".join(
        f"coalesce(({expr})::VARCHAR, chr(0))" for expr in field_exprs
    )


EVENT_FINGERPRINTS = "SELECT * FROM " + union_by_name(
    f"""SELECT '{topic}' AS topic, {day("produced_at")} AS day, count(*) AS row_count,
               sum(('0x' || left(sha256({_canonical_row_string(topic)}), 15))::BIGINT)::DECIMAL(38, 0) AS digest
        FROM {topic} GROUP BY ALL""" for topic in TOPICS
)
