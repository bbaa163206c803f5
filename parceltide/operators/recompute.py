"""Independent batch recompute of the SLA metric, used to validate the view.

Reconciliation cannot detect a bug that both sides share, so this module reimplements eligibility,
windowing, delivery filtering and counting, and imports nothing from the views.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.domain import SLA_WINDOW
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.measures import percent
from parceltide.functions.times import format_interval
from parceltide.operators.joins import lookup

RECOMPUTED_KEY = (
    "window_start",
    "window_end",
    "seller_id",
    "product_category",
    "state_code",
)
RECOMPUTED_COUNTS = ("orders_placed_count", "within_sla_count", "breached_sla_count")

# Timestamps are bucketed into spans of 2**30 microseconds, about 18 minutes.
_SPAN_BITS = 30


def _cumulative_scan_count_sql(counts_column: str, upper_bound: str) -> str:
    return f"coalesce(aggregate({counts_column}, 0L, (total, tally) -> total + IF(tally.at <= {upper_bound}, tally.scans, 0)), 0)"


def _with_delivery_counts(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Add delivery counts to each order row: ``found`` (all), ``timed`` (timestamped) and ``met`` (by ``deadline``).

    To avoid a many-to-many join, each row is compared with the per-span counts for its order id, and with
    individual timestamps only for the span that contains its deadline.
    """
    deliveries = scans.filter(
        F.col("status").eqNullSafe("delivered") & F.col("is_final").eqNullSafe(True)
    )
    span_counts = (
        deliveries.groupBy("order_id", F.unix_micros("scanned_at").alias("at"))
        .agg(*aliased_columns(scans="count(*)"))
        .groupBy("order_id", F.shiftright("at", _SPAN_BITS).alias("span"))
        .agg(
            *aliased_columns(
                instants="collect_list(struct(at, scans))", scans="sum(scans)"
            )
        )
    )
    order_aggs = aliased_columns(
        found="sum(scans)",
        timed="sum(IF(span IS NULL, 0, scans))",
        spans="collect_list(struct(span AS at, scans))",
    )
    with_totals = lookup(
        orders, span_counts.groupBy("order_id").agg(*order_aggs), ["order_id"]
    ).selectExpr(
        "* EXCEPT (spans)",
        f"shiftright(deadline, {_SPAN_BITS}) AS span",
        f"{_cumulative_scan_count_sql('spans', f'shiftright(deadline, {_SPAN_BITS}) - 1')} AS earlier",
    )
    with_deadline_span = lookup(
        with_totals, span_counts.drop("scans"), ["order_id", "span"]
    )
    on_time_count = (
        f"earlier + {_cumulative_scan_count_sql('instants', 'deadline')} AS met"
    )
    return with_deadline_span.selectExpr(
        *orders.columns, "found", "timed", on_time_count
    )


def with_evaluated_compliance(counts: DataFrame) -> DataFrame:
    """Add the on-time percentage among deliveries that could be evaluated, or 0 if there are none."""
    compliance = percent("within_sla_count", "within_sla_count + breached_sla_count")
    return counts.withColumn("sla_compliance_pct", F.coalesce(compliance, F.lit(0.0)))


def recompute_sla(
    orders: DataFrame, scans: DataFrame, window: timedelta = SLA_WINDOW
) -> DataFrame:
    """Recompute the rows of the stored SLA table from raw events, including late arrivals."""
    is_null_field_fault = (
        "fault_type <=> 'null_field' AND is_injected_fault IS NOT FALSE"
    )
    windowed_orders = (
        orders.filter(f"NOT ({is_null_field_fault})")
        .withColumn("_window", F.window("event_time", format_interval(window)))
        .withColumns(
            {"window_start": F.col("_window.start"), "window_end": F.col("_window.end")}
        )
        .groupBy(
            *RECOMPUTED_KEY,
            "order_id",
            F.unix_micros("sla_deadline_at").alias("deadline"),
        )
        .agg(*aliased_columns(copies="count(*)"))
    )
    count_aggs = aliased_columns(
        orders_placed_count="sum(copies * coalesce(found, 1))",
        within_sla_count="sum(copies * met)",
        breached_sla_count="sum(IF(deadline IS NULL, 0, copies * (coalesce(timed, 0) - met)))",
    )
    return with_evaluated_compliance(
        _with_delivery_counts(windowed_orders, scans)
        .groupBy(*RECOMPUTED_KEY)
        .agg(*count_aggs)
    )
