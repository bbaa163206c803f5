"""Deduplication: select one row per key, or collapse duplicates into counts and expand them again.

Deduplication uses aggregations, so duplicates are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parceltide.domain import DUPLICATE_FAULT_TYPES, SLA_KEY
from parceltide.functions.expressions import (
    all_not_null_sql,
    aliased_columns,
    is_in_sql,
)

# Duplicates share an event id. A row without one is a distinct event, identified by its record id.
EVENT_IDENTITY = ("event_id", "_anonymous_record")

_COPIES_PER_TASK = 100_000


def collapse_duplicates(df: DataFrame, count_column: str = "_copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts.

    Call this before a join. Identical rows compress so well that adaptive query execution, which
    detects skew by size in bytes, misses partitions dominated by them.
    """
    return df.groupBy(*df.columns).agg(*aliased_columns(**{count_column: "count(*)"}))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Reverse :func:`collapse_duplicates`, spreading rows with a large ``_copies`` count across tasks."""
    chunks = df.filter("_copies > 0").selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {_COPIES_PER_TASK}L)) AS _done"
    )
    # Set the partition count explicitly so adaptive query execution does not coalesce the small partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .selectExpr(
            "*",
            f"explode(array_repeat(0, int(least(_copies - _done, {_COPIES_PER_TASK})))) AS _copy",
        )
        .drop("_copies", "_done", "_copy")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key according to ``order_by``, with ``aggregates`` appended as columns."""
    return _select_row_per_key("min_by", df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row per key according to ``order_by``, with ``aggregates`` appended as columns."""
    return _select_row_per_key("max_by", df, keys, order_by, aggregates)


def _select_row_per_key(
    agg_function: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    row_sql = f"{agg_function}(struct({value_columns}), struct({', '.join(order_by)}))"
    projection = (
        name if name in keys else f"_row.{name} AS {name}" for name in df.columns
    )
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(_row=row_sql, **aggregates))
        .selectExpr(*projection, *aggregates)
    )


def with_event_identity(events: DataFrame) -> DataFrame:
    """Add the ``_anonymous_record`` column required by :data:`EVENT_IDENTITY`."""
    return events.selectExpr(
        "*", "IF(event_id IS NULL, record_id, NULL) AS _anonymous_record"
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate a topic's events, recording each event's input row count in ``copies``.

    The original takes priority over a tagged duplicate or requeue, with ties going to the earliest
    message. An event that exists only as a tagged duplicate is kept.
    """
    order_by = [is_in_sql("fault_type", DUPLICATE_FAULT_TYPES), "record_id"]
    keyed_events = with_event_identity(events.drop("copies"))
    return first_per_key(
        keyed_events, EVENT_IDENTITY, order_by, copies="count(*)"
    ).drop("_anonymous_record")


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id``, ``event_time`` and ``columns`` from each order's first message with an event time."""
    messages = orders.filter(all_not_null_sql("order_id", "event_time"))
    return _first_messages(messages, "order_id", "event_time", *columns)


def distinct_shipments(shipments: DataFrame, *columns: str) -> DataFrame:
    """Return ``shipment_id`` and ``columns`` from each shipment's first message."""
    return _first_messages(
        shipments.filter(all_not_null_sql("shipment_id")), "shipment_id", *columns
    )


def _first_messages(messages: DataFrame, key: str, *columns: str) -> DataFrame:
    return first_per_key(
        messages.selectExpr(key, "record_id", *columns), [key], ["record_id"]
    ).drop("record_id")


def current_sla_rows(inserts: DataFrame, *measures: str) -> DataFrame:
    """Return the latest row per key from unmerged SLA inserts, ordered by ``window_end``, then ``insert_id``.

    Pass ``measures`` to limit which measure columns are shuffled; by default every column is kept.
    """
    if measures:
        inserts = inserts.selectExpr(*SLA_KEY, "window_end", "insert_id", *measures)
    return last_per_key(inserts, SLA_KEY, ["window_end", "insert_id"])
