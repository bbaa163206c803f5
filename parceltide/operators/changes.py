"""Change detection for upserts into keyed tables, and reconciliation of view totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.times import utc_day
from parceltide.operators.catalog import View
from parceltide.operators.events import stack_tables
from parceltide.operators.joins import join_null_safe

# Aggregates over a ``change`` column.
CHANGE_COUNTS = {
    f"rows_{kind}": f"count_if(change = '{kind}')"
    for kind in ("added", "revised", "removed")
}

_FLOAT_TOLERANCE = 1e-9


def effective_changes(
    updates: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upsert rows that would modify ``target``, with ``change`` set to added, revised or removed."""
    value_types = {name: dtype for name, dtype in target.dtypes if name not in keys}
    is_unchanged = " AND ".join(
        f"({name} <=> _old.{name}"
        + (
            f" OR abs({name} - _old.{name}) <= {_FLOAT_TOLERANCE})"
            if dtype == "double"
            else ")"
        )
        for name, dtype in value_types.items()
    )
    is_deleted = "_deleted" if "_deleted" in updates.columns else "false"
    change_sql = f"""CASE WHEN {is_deleted} THEN IF(_old IS NULL, NULL, 'removed')
                      WHEN _old IS NULL THEN 'added' WHEN ({is_unchanged}) IS NOT TRUE THEN 'revised' END"""
    existing = target.selectExpr(*keys, f"struct({', '.join(value_types)}) AS _old")
    joined = join_null_safe(updates, existing, keys, "left")
    return joined.selectExpr(*updates.columns, f"{change_sql} AS change").filter(
        all_not_null_sql("change")
    )


def daily_changes(changes: Mapping[View, DataFrame]) -> DataFrame:
    """Count each view's :func:`effective_changes` by the UTC day of the window end."""
    changes_by_view = {
        view.name: df.select(utc_day(view.end).alias("day"), "change")
        for view, df in changes.items()
    }
    return (
        stack_tables(changes_by_view, "view_name")
        .groupBy("view_name", "day")
        .agg(*aliased_columns(**CHANGE_COUNTS))
    )


def compare_totals(live: DataFrame, batch: DataFrame) -> DataFrame:
    """Join live and batch ``daily_totals`` and flag mismatches as ``diverged``. A missing side counts as 0."""
    renamed_batch = batch.withColumnsRenamed(
        {name: f"batch_{name}" for name in ("row_count", "total")}
    )
    joined = live.join(renamed_batch, ["view_name", "day"], "full").fillna(0)
    return joined.selectExpr(
        "*", "row_count <> batch_row_count OR total <> batch_total AS diverged"
    )
