"""Reports on the result store's reconciliation audit log and its tables of unmerged inserts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parceltide.domain import SLA_KEY
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import SECOND, elapsed_whole
from parceltide.operators.events import union_all
from parceltide.operators.reconcile import CONVERGED, DIVERGED, WITHIN_TOLERANCE


def _in_last_check(audit: DataFrame) -> Column:
    return F.col("checked_at") == audit.selectExpr("max(checked_at)").scalar()


def get_last_diverged_keys(audit: DataFrame) -> DataFrame:
    """Return the distinct keys marked as diverged in the latest check."""
    latest_diverged = audit.filter(f"status = '{DIVERGED}'").filter(
        _in_last_check(audit)
    )
    return latest_diverged.selectExpr(*SLA_KEY, "checked_at", "abs_delta").distinct()


def verdict_summary(audit: DataFrame) -> DataFrame:
    """Summarize verdicts by status for the full history (``all``) and the most recent check (``latest``).

    Past divergences remain in the history, so only the latest check can confirm recovery.
    """
    scopes = F.when(_in_last_check(audit), F.lit(["all", "latest"])).otherwise(
        F.lit(["all"])
    )
    return (
        audit.withColumn("scopes", scopes)
        .selectExpr("explode(scopes) AS scope", "status", "abs_delta")
        .groupBy("scope", "status")
        .agg(*aliased_columns(verdict_count="count(*)", max_abs_delta="max(abs_delta)"))
        .selectExpr(
            "scope",
            "status",
            "verdict_count",
            "sum(verdict_count) OVER (PARTITION BY scope) AS scope_total",
            "max_abs_delta",
        )
    )


def divergence_episodes(audit: DataFrame) -> DataFrame:
    """Return one row per key and sequence of consecutive diverged checks, with the time to recovery.

    All rows in an episode share the same next non-diverged check, which serves as the grouping key.
    After deduplication each key has one row per check, which bounds the window partition size.
    """
    window_spec = f"PARTITION BY {', '.join(SLA_KEY)} ORDER BY checked_at DESC"
    return (
        audit.selectExpr(
            *SLA_KEY, "checked_at", f"status = '{DIVERGED}' AS diverged", "abs_delta"
        )
        .distinct()
        .selectExpr(
            "*",
            f"min(IF(diverged, NULL, checked_at)) OVER ({window_spec}) AS recovered_at",
        )
        .filter("diverged")
        .groupBy(*SLA_KEY, "recovered_at")
        .agg(
            *aliased_columns(
                diverged_at="min(checked_at)",
                checks_diverged="count(*)",
                peak_abs_delta="max(abs_delta)",
            )
        )
        .selectExpr(
            *SLA_KEY, "diverged_at", "checks_diverged", "peak_abs_delta", "recovered_at"
        )
        .withColumn(
            "recovery_seconds", elapsed_whole("diverged_at", "recovered_at", SECOND)
        )
    )


def table_growth(writes: DataFrame) -> DataFrame:
    """Count inserts and current rows per ``table_name`` and write run. Only a key's first write counts as growth."""
    run_cols = ("table_name", "written_at")
    inserts = (
        writes.selectExpr(*run_cols, "insert_id")
        .distinct()
        .selectExpr(*run_cols, "true AS is_insert")
    )
    new_keys = writes.groupBy("table_name", *SLA_KEY).agg(
        *aliased_columns(written_at="min(written_at)")
    )
    run_counts = (
        inserts.union(new_keys.selectExpr(*run_cols, "false"))
        .groupBy(*run_cols)
        .agg(
            *aliased_columns(
                rows_inserted="count_if(is_insert)", growth="count_if(NOT is_insert)"
            )
        )
    )
    running_total = "sum(growth) OVER (PARTITION BY table_name ORDER BY written_at)"
    return run_counts.selectExpr(
        *run_cols, "rows_inserted", f"{running_total} AS current_rows", "growth"
    )


def store_report(
    stream_writes: DataFrame, batch_writes: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return one row with key counts for both SLA tables, verdict totals, and whether the latest check passed."""
    key_counts = [
        writes.selectExpr(*SLA_KEY).distinct().selectExpr(f"count(*) AS {name}")
        for name, writes in (
            ("stream_rows", stream_writes),
            ("batch_rows", batch_writes),
        )
    ]
    last_divergence = f"max(IF(status = '{DIVERGED}', checked_at, NULL))"
    verdict_stats = audit.selectExpr(
        "count(*) AS audit_rows",
        *(
            f"count_if(status = '{status}') AS {status}_rows"
            for status in (WITHIN_TOLERANCE, DIVERGED, CONVERGED)
        ),
        "max(checked_at) AS last_checked_at",
        f"({last_divergence} = max(checked_at)) IS NOT TRUE AS last_check_clean",
    )
    metrics = union_all([*key_counts, verdict_stats])
    return metrics.selectExpr(*(f"max({name}) AS {name}" for name in metrics.columns))
