"""Match orders to deliveries at linear cost, regardless of key skew.

Every order row matches every delivery with the same order id, which usually yields one or two
pairs. However, a stuck producer can repeat an id millions of times on both sides, making a join
quadratic within a single task. Rows are therefore counted per id first. Non-skewed ids are joined;
for skewed ids the pairs are only counted, by ranking each deadline among the delivery times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.operators.crowding import SkewedKeys, find_skewed_keys
from parceltide.operators.dedup import collapse_duplicates
from parceltide.operators.events import union_all
from parceltide.operators.joins import lookup
from parceltide.operators.running import running
from parceltide.session import durable

# SQL predicate for scans that record a completed delivery.
IS_DELIVERY = "is_final AND status = 'delivered'"


def find_skewed_delivery_keys(
    orders: DataFrame, scans: DataFrame, max_pairs: int | None = None
) -> SkewedKeys:
    """Find the order ids that would produce too many order-delivery pairs."""
    return find_skewed_keys(orders, scans.filter(IS_DELIVERY), max_pairs)


def match_by_join(
    orders: DataFrame, deliveries: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Implement :func:`match_deliveries` for non-skewed ids, returning one row per pair."""
    return orders.join(deliveries, list(join_keys), "left").selectExpr(
        "* EXCEPT (scanned_at)",
        "1L AS pairs",
        "IF(scanned_at IS NOT NULL, 1L, 0L) AS timed",
        "IF(scanned_at <= sla_deadline_at, 1L, 0L) AS on_time",
        "IF(scanned_at > sla_deadline_at, 1L, 0L) AS overdue",
    )


def match_by_count(
    orders: DataFrame, deliveries: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Implement :func:`match_deliveries` for skewed ids, counting pairs per distinct order row without generating them."""
    group_keys = [name for name in deliveries.columns if name != "scanned_at"]
    # Materialise both: they are read several times below, and each read would otherwise rescan the full table.
    order_counts = durable(collapse_duplicates(orders))
    scan_counts = durable(collapse_duplicates(deliveries, "_scans"))
    totals = scan_counts.groupBy(*group_keys).agg(
        *aliased_columns(
            _deliveries="sum(_scans)", _timed="sum(IF(scanned_at IS NULL, 0, _scans))"
        )
    )
    deadlines = lookup(order_counts, totals, join_keys).selectExpr(
        "*", "sla_deadline_at AS scanned_at"
    )
    timed_scans_sql = "IF(scanned_at IS NULL, 0, _scans)"
    return (
        running(
            union_all([deadlines, scan_counts]),
            group_keys,
            "scanned_at",
            "sum",
            timed_scans_sql,
            "_met",
        )
        .filter(all_not_null_sql("_copies"))
        .selectExpr(
            *dict.fromkeys([*orders.columns, *group_keys]),
            "_copies * coalesce(_deliveries, 1) AS pairs",
            "_copies * coalesce(_timed, 0) AS timed",
            "_copies * _met AS on_time",
            "IF(sla_deadline_at IS NULL, 0, _copies * (coalesce(_timed, 0) - _met)) AS overdue",
        )
    )


def match_deliveries(
    orders: DataFrame,
    scans: DataFrame,
    crowded: SkewedKeys | None = None,
    within: Sequence[str] = (),
    cohort: Sequence[str] = (),
) -> DataFrame:
    """Match order rows to the deliveries in ``scans``, returning weighted rows to be summed.

    The join keys are ``order_id`` and any columns in ``within``. ``orders`` must also contain
    ``sla_deadline_at``, and should have few other columns. The result contains the order columns,
    the ``cohort`` columns (low-cardinality scan attributes), and:

    - ``pairs``: the number of pairs the row represents, counting an undelivered order as one;
    - ``timed``: the number of pairs with a non-null ``scanned_at``;
    - ``on_time`` and ``overdue``: the number scanned by the deadline and after it, respectively.

    Skewed keys are detected eagerly unless supplied in ``crowded``. Skew handling is added to the
    query plan only if there are skewed keys.
    """
    join_keys = ["order_id", *within]
    deliveries = scans.filter(
        f"{IS_DELIVERY} AND {all_not_null_sql(*join_keys)}"
    ).selectExpr(*join_keys, *cohort, "scanned_at")
    crowded = crowded or find_skewed_delivery_keys(orders, scans)
    non_skewed_matches = match_by_join(*crowded.others(orders, deliveries), join_keys)
    if crowded.hashes is None:
        return non_skewed_matches
    return non_skewed_matches.unionByName(
        match_by_count(*crowded.among(orders, deliveries), join_keys)
    )


def first_deliveries(scans: DataFrame, key: str) -> DataFrame:
    """Return the earliest delivery time as ``delivered_at`` per ``key``, an order or shipment id column."""
    deliveries = scans.filter(f"{IS_DELIVERY} AND {all_not_null_sql(key)}")
    return deliveries.groupBy(key).agg(*aliased_columns(delivered_at="min(scanned_at)"))
