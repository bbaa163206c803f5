"""Data quality rules. A rule is a SQL predicate that must be true, so a null result is a violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ACTIVITY_TYPES,
    CARRIERS,
    EVENT_VERSION,
    FAULT_TYPES,
    ORDERS_TOPIC,
    PAYMENT_TYPES,
    SCAN_STATUSES,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    SLA_HOURS,
    SLA_WINDOW,
)
from parceltide.functions.expressions import (
    all_not_null_sql,
    aliased_columns,
    is_in_sql,
    quoted,
)
from parceltide.functions.times import shift
from parceltide.operators.events import is_final_status, sla_deadline
from parceltide.operators.joins import lookup

Rules = Mapping[str, Column | str]


def envelope_rules(topic: str) -> Rules:
    """Return the validation rules for the event envelope, keyed by column name."""
    return {
        **{
            name: all_not_null_sql(name)
            for name in ("event_id", "produced_at", "event_time", "is_injected_fault")
        },
        "event_type": f"event_type = {quoted(topic)}",
        "event_version": f"event_version = {quoted(EVENT_VERSION)}",
        "fault_type": f"fault_type IS NULL OR {is_in_sql('fault_type', FAULT_TYPES)}",
    }


def value_rules(topic: str) -> Rules:
    """Return the allowed-value, range and cross-field rules for topic-specific columns."""
    is_review = "activity_type <=> 'review_replied'"
    return {
        ORDERS_TOPIC: {
            "product_category": is_in_sql("product_category", SLA_HOURS),
            "sla_deadline_at": F.col("sla_deadline_at")
            == sla_deadline("product_category", "event_time"),
            "payment_type": is_in_sql("payment_type", PAYMENT_TYPES),
            "order_item_count": "order_item_count >= 1",
            "payment_value_brl": "payment_value_brl > 0",
            "state_code": "length(state_code) = 2",
        },
        SHIPMENTS_TOPIC: {
            "carrier_code": is_in_sql("carrier_code", CARRIERS),
            "days_to_pickup": "days_to_pickup >= 0",
            "estimated_delivery_at": "estimated_delivery_at > actual_pickup_at",
        },
        SCANS_TOPIC: {
            "status": is_in_sql("status", SCAN_STATUSES),
            "is_final": F.col("is_final") == is_final_status("status"),
            "delivery_zone": r"delivery_zone RLIKE r'\A[0-9]{3}\z'",
            "scanned_at": all_not_null_sql("scanned_at"),
        },
        ACTIVITY_TOPIC: {
            "unknown_type": is_in_sql("activity_type", ACTIVITY_TYPES),
            "missing_score": f"NOT ({is_review}) OR review_score IS NOT NULL",
            "score_out_of_range": f"NOT ({is_review}) OR (review_score BETWEEN 1 AND 5) IS NOT FALSE",
            "stray_score": f"{is_review} OR review_score IS NULL",
        },
    }[topic]


def sla_table_rules() -> Rules:
    """Return the row-level invariants of an SLA table."""
    return {
        "counts": "decimal(0) + within_sla_count + breached_sla_count <= orders_placed_count",
        "percentage": "sla_compliance_pct BETWEEN 0 AND 100",
        "window": F.col("window_end") == shift("window_start", SLA_WINDOW),
    }


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule with ``rows_checked`` and ``violations``, computed in a single pass."""
    pass_counts = {
        name: F.count_if(F.expr(rule) if isinstance(rule, str) else rule)
        for name, rule in rules.items()
    }
    return (
        df.agg(*aliased_columns(rows_checked="count(*)", **pass_counts))
        .unpivot("rows_checked", list(rules), "rule", "passed")
        .selectExpr("rule", "rows_checked", "rows_checked - passed AS violations")
    )


def find_broken_references(
    children: DataFrame,
    parents: DataFrame,
    parent_entity: str,
    denormalized_entity: str,
) -> DataFrame:
    """Find child messages that violate referential integrity.

    Either ``<parent_entity>_id`` is unknown, or ``<denormalized_entity>_id`` matches no row of that parent.
    Nearly all children match a parent and are removed by the anti join, so only the rest are classified.
    """
    parent_key = f"{parent_entity}_id"
    denormalized_key = f"{denormalized_entity}_id"
    join_keys = [parent_key, denormalized_key]
    messages = children.selectExpr("record_id", "event_id", *join_keys).distinct()
    unmatched = lookup(
        messages, parents.selectExpr(*join_keys).distinct(), join_keys, "left_anti"
    )
    known_parents = parents.selectExpr(parent_key, "true AS _known").distinct()
    return lookup(unmatched, known_parents, [parent_key]).selectExpr(
        "record_id",
        "event_id",
        f"{parent_key} AS parent_id",
        f"IF(_known, '{denormalized_entity}_mismatch', 'unknown_{parent_entity}') AS problem",
    )
