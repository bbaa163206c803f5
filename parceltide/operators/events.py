"""Helpers for event logs and the event envelope.

A *log* holds several topics in one DataFrame: a ``topic`` column and the union of their
columns, null where a topic lacks one. Filtering a log by topic adds no overhead, since Catalyst
prunes the other branches of the union.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from parceltide.domain import EVENT_VERSION, FINAL_STATUSES, SCANS_TOPIC, SLA_HOURS
from parceltide.functions.expressions import aliased_columns, is_in_sql, quoted
from parceltide.functions.times import HOUR, to_utc_instant, shift
from parceltide.schemas import EVENT_SCHEMAS, TIMESTAMP


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_tables(
    tables: Mapping[str, DataFrame], label_column: str = "topic"
) -> DataFrame:
    """Union tables into a log, recording each table's name in ``label_column``."""
    return union_all(
        df.selectExpr(f"{quoted(name)} AS {label_column}", "*")
        for name, df in tables.items()
    )


def filter_by_topic(log: DataFrame, topic: str) -> DataFrame:
    """Return the rows for the given topic."""
    return log.filter(f"topic = {quoted(topic)}")


def time_column(topic: str) -> str:
    """Return the name of a topic's event-time column. Scans use the carrier's timestamp."""
    return "scanned_at" if topic == SCANS_TOPIC else "event_time"


def row_time_sql(log: DataFrame) -> str:
    """Build a SQL expression that reads each row's event time from its topic's :func:`time_column`."""
    scan_time, event_time = (
        name if name in log.columns else "NULL" for name in ("scanned_at", "event_time")
    )
    return f"IF(topic = '{SCANS_TOPIC}', {scan_time}, {event_time})"


def sla_deadline(category: str, placed_at: str) -> Column:
    """Return an order's delivery deadline, or null for an unknown category."""
    when_clauses = " ".join(
        f"WHEN {quoted(name)} THEN {hours}" for name, hours in SLA_HOURS.items()
    )
    return shift(placed_at, HOUR, f"CASE {category} {when_clauses} END")


def is_final_status(status: str) -> Column:
    """Return whether a scan status is terminal."""
    return F.expr(is_in_sql(status, FINAL_STATUSES))


def with_envelope(
    df: DataFrame, topic: str, event_id: Column | str, event_time: Column | str
) -> DataFrame:
    """Add the event envelope columns, with no injected fault and ``produced_at`` equal to ``event_time``."""
    envelope = aliased_columns(
        event_id=event_id,
        event_type=quoted(topic),
        event_version=quoted(EVENT_VERSION),
        produced_at=event_time,
        event_time=event_time,
        is_injected_fault="false",
        fault_type="string(NULL)",
    )
    return df.select(*envelope, "*")


def conform_to_schema(df: DataFrame, topic: str) -> DataFrame:
    """Cast a loosely typed extract, such as a CSV export, to a topic's schema.

    Missing columns become null, and timestamps may be ISO strings or timezone-naive. A numeric
    timestamp column raises ``TypeError`` because its unit is ambiguous.
    """
    source_types = dict(df.dtypes)

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType)
        if field.dataType == TIMESTAMP:
            return to_utc_instant(field.name, source_types[field.name])
        return F.col(field.name).try_cast(field.dataType)

    return df.select(
        *(cast_field(field).alias(field.name) for field in EVENT_SCHEMAS[topic])
    )
