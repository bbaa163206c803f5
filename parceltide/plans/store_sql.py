"""DuckDB SQL equivalents of the jobs in :mod:`parceltide.plans.store`."""

from parceltide.domain import TOPICS
from parceltide.plans.common_sql import (
    SLA_KEY_COLUMNS,
    latest_sla_rows,
    day,
    union_by_name,
)
from parceltide.plans.live_sql import VIEW_TOTALS, all_views
from parceltide.plans.views_sql import FULFILLMENT_SLA
from parceltide.schemas import SLA_WRITE_TABLES

CURRENT_SLA = f"SELECT * EXCLUDE (insert_id, written_at) FROM {latest_sla_rows('sla_stream_writes')}"

SELLER_SLA = f"""{CURRENT_SLA}
    WHERE seller_id = '5e11e400-7c1d-4b6a-9f30-2a8d6c41e7b5' AND window_start > TIMESTAMPTZ '2025-02-26 00:00:00+00'"""

EARLIEST_SLA_WINDOWS = f"""
    SELECT (row_number() OVER (ORDER BY {SLA_KEY_COLUMNS}))::INT AS position, * FROM ({CURRENT_SLA}) ORDER BY position LIMIT 10"""

SLA_TABLE_GROWTH = """
    SELECT *, current_rows - lag(current_rows, 1, 0) OVER (PARTITION BY table_name ORDER BY written_at) AS growth
    FROM """ + union_by_name(
    f"""SELECT '{name}' AS table_name, written_at, rows_inserted,
               (SELECT count(DISTINCT ({SLA_KEY_COLUMNS})) FROM {name} so_far WHERE so_far.written_at <= run.written_at)
                   AS current_rows
        FROM (SELECT written_at, count(DISTINCT insert_id) AS rows_inserted FROM {name} GROUP BY ALL) run"""
    for name in SLA_WRITE_TABLES
)

RESULTS_REPORT = f"""
    SELECT (SELECT count(*) FROM {latest_sla_rows("sla_stream_writes")}) AS stream_rows,
           (SELECT count(*) FROM {latest_sla_rows("sla_batch_writes")}) AS batch_rows,
           count(*) AS audit_rows,
           count(*) FILTER (status = 'within_tolerance') AS within_tolerance_rows,
           count(*) FILTER (status = 'diverged') AS diverged_rows,
           count(*) FILTER (status = 'converged') AS converged_rows,
           max(checked_at) AS last_checked_at,
           count(*) FILTER (status = 'diverged' AND checked_at = last_check) = 0 AS last_check_clean
    FROM (SELECT *, max(checked_at) OVER () AS last_check FROM reconciliation_audit)"""

COMPACTION_BY_DAY = f"""
    SELECT * FROM (SELECT {day("window_start")} AS day, count(*) AS rows_before FROM sla_stream_writes GROUP BY ALL)
    JOIN (SELECT {day("window_start")} AS day, count(*) AS rows_after,
                 sum(orders_placed_count)::BIGINT AS orders_placed_count,
                 sum(within_sla_count)::BIGINT AS within_sla_count,
                 sum(breached_sla_count)::BIGINT AS breached_sla_count
          FROM ({CURRENT_SLA}) GROUP BY ALL) USING (day)"""

SYNCED_SLA = f"""
    SELECT * EXCLUDE (is_new) FROM (
        SELECT *, false AS is_new FROM ({CURRENT_SLA})
        UNION ALL
        SELECT * EXCLUDE (delivered_count) REPLACE (coalesce(sla_compliance_pct, 0) AS sla_compliance_pct), true
        FROM ({FULFILLMENT_SLA}))
    QUALIFY row_number() OVER (PARTITION BY {SLA_KEY_COLUMNS} ORDER BY window_end DESC, is_new DESC) = 1"""


def _cursor_polls_query(view_name: str) -> str:
    ctes, cursor = [], "NULL::TIMESTAMPTZ"
    for index, polled_at in enumerate(
        f"TIMESTAMPTZ '2025-03-{day_of_month} 00:00:00+00'"
        for day_of_month in (10, 17, 24, 31)
    ):
        view_query = all_views(
            {
                topic: f"(FROM {topic} WHERE produced_at <= {polled_at})"
                for topic in TOPICS
            }
        )[view_name]
        ctes.append(
            f"""poll{index} AS MATERIALIZED (
                SELECT '{view_name}' AS view_name, {polled_at} AS polled_at, count(*) AS rows_copied,
                       coalesce({VIEW_TOTALS[view_name]}, 0)::BIGINT AS total,
                       coalesce(max(window_end), {cursor}) AS cursor_at
                FROM ({view_query})
                WHERE window_end <= {polled_at} - INTERVAL 60 SECOND AND coalesce(window_end > {cursor}, true))"""
        )
        cursor = f"(SELECT cursor_at FROM poll{index})"
    return f"WITH {', '.join(ctes)} FROM {union_by_name(f'FROM poll{index}' for index in range(len(ctes)))}"


CURSOR_POLLS = "SELECT * FROM " + union_by_name(
    _cursor_polls_query(view) for view in VIEW_TOTALS if view != "seller_alerts"
)
