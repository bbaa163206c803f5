"""Tests that verify scalability and skew handling using small datasets."""

import pytest
from pyspark.sql import functions as F

from parceltide.domain import ORDERS_TOPIC, SCANS_TOPIC
from parceltide.operators import views
from parceltide.operators.broadcast import broadcast_if_small
from parceltide.operators.deliveries import find_skewed_delivery_keys, match_deliveries
from parceltide.operators.joins import lookup
from parceltide.operators.lateness import mark_late
from parceltide.operators.recompute import RECOMPUTED_COUNTS, recompute_sla
from parceltide.operators.reconcile import attribute_late_events
from parceltide.operators.running import running
from parceltide.plans import analytics, live, store
from parceltide.plans import views as view_jobs
from parceltide.session import resolve_work_dir
from parceltide.sources.datasets import read_log, read_table, read_tables
from tests.builders import values
from tests.comparison import assert_same_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_sla_counts_avoid_join_explosion_when_both_sides_are_skewed(spark):
    num_rows = 100_000
    skewed_df = spark.range(num_rows).selectExpr(
        "'stuck' AS order_id", "timestamp_seconds(id * 10) AS moment"
    )
    orders_df = skewed_df.selectExpr(
        "order_id",
        "moment AS sla_deadline_at",
        "timestamp_seconds(0) AS event_time",
        "false AS is_injected_fault",
        *(
            f"string(NULL) AS {name}"
            for name in ("fault_type", "seller_id", "product_category", "state_code")
        ),
    )
    scans_df = skewed_df.selectExpr(
        "order_id", "moment AS scanned_at", "true AS is_final", "'delivered' AS status"
    )
    on_time_count = num_rows * (num_rows + 1) // 2
    counts = values(
        views.fulfillment_sla(orders_df, scans_df), *views.SLA_COUNT_COLUMNS
    )
    assert counts == [
        (num_rows**2, num_rows**2, on_time_count, num_rows**2 - on_time_count)
    ]
    assert values(recompute_sla(orders_df, scans_df), *RECOMPUTED_COUNTS) == [
        (num_rows**2, on_time_count, num_rows**2 - on_time_count)
    ]


def make_skewed_order_events(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id",
        "'stuck' AS order_id",
        "timestamp_seconds(1e9 + id) AS moment",
        *(
            f"string(id) AS {name}"
            for name in "event_id shipment_id seller_id state_code product_category".split()
        ),
    )


def test_late_shipments_avoids_join_explosion_on_skewed_order_id(spark):
    num_rows = 100_000
    orders_df = make_skewed_order_events(spark, num_rows).selectExpr(
        "*", "IF(id = 0, timestamp_seconds(0), moment) AS event_time"
    )
    shipments_df = orders_df.selectExpr(
        "*", "IF(id = 0, timestamp_seconds(2e9), moment) AS actual_pickup_at"
    )
    assert views.late_shipments(orders_df, shipments_df).count() == 4 * (
        2 * num_rows - 1
    )


def test_late_event_attribution_avoids_join_explosion_on_skewed_order_id(spark):
    stack_topics_expr = f"stack(2, '{ORDERS_TOPIC}', NULL, '{SCANS_TOPIC}', 'late') AS (topic, drop_reason)"
    log_df = make_skewed_order_events(spark, 100_000).selectExpr(
        "*",
        "moment AS event_time",
        "moment AS scanned_at",
        "timestamp_seconds(1e9 + id - 99998) AS sla_deadline_at",
        *(
            "false AS is_injected_fault",
            "string(NULL) AS fault_type",
            "true AS is_final",
            "'delivered' AS status",
        ),
        stack_topics_expr,
    )
    attributions = values(attribute_late_events(log_df), "seller_id", "late_event_ids")
    assert attributions == [("99998", ["0"]), ("99999", ["0", "1"])]


def test_skew_handling_matches_plain_join_totals_by_cohort(spark, awkward_dir):
    orders_df, scans_df = read_tables(spark, awkward_dir, ORDERS_TOPIC, SCANS_TOPIC)
    projected_orders_df = orders_df.select("order_id", "sla_deadline_at", "seller_id")

    def compute_totals(max_pairs):
        matched_df = match_deliveries(
            projected_orders_df,
            scans_df,
            find_skewed_delivery_keys(orders_df, scans_df, max_pairs),
            cohort=["delivery_zone"],
        )
        return matched_df.groupBy(*projected_orders_df.columns, "delivery_zone").agg(
            *views.sla_agg_exprs()
        )

    assert_same_rows(compute_totals(0), compute_totals(10**9))


def test_lookup_uses_aqe_skew_join_for_hot_key(spark, settings, plan_of):
    settings(NO_BROADCAST_CONF | SMALL_PARTITION_CONF)
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.sum("id"), F.sum("count")
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_late_shipments_uses_aqe_skew_join_for_hot_order_id(spark, settings, plan_of):
    settings(NO_BROADCAST_CONF | SMALL_PARTITION_CONF)
    events_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(id) AS id", "timestamp_seconds(id) AS time"
    )
    dimension_exprs = (
        f"id AS {name}" for name in ("seller_id", "state_code", "product_category")
    )
    orders_df = events_df.selectExpr(
        "IF(hash(id) % 2 = 0, '0', id) AS order_id",
        "time AS event_time",
        *dimension_exprs,
    )
    shipments_df = events_df.selectExpr(
        "id AS order_id", "nullif(id, '0') AS shipment_id", "time AS actual_pickup_at"
    )
    alerts_df = views.late_shipments(orders_df, shipments_df)
    assert (
        alerts_df.toArrow().num_rows == 4 * orders_df.filter("order_id = '0'").count()
    )
    assert "skew=true" in plan_of(alerts_df)


def test_broadcasts_only_within_row_limit(spark, settings, plan_of):
    settings(NO_BROADCAST_CONF)
    assert "Broadcast" in plan_of(
        spark.range(9).join(broadcast_if_small(spark.range(5), max_rows=5), "id")
    )
    over_limit_df = spark.range(9).join(
        broadcast_if_small(spark.range(6), max_rows=5), "id"
    )
    assert "Broadcast" not in plan_of(over_limit_df)
    assert over_limit_df.count() == 6


@pytest.mark.parametrize(
    ("aggregate", "direction"), [("sum", "ASC"), ("max", "ASC"), ("min", "DESC")]
)
def test_bucketed_running_aggregate_matches_window_function(
    spark, awkward_dir, aggregate, direction
):
    scans_df = read_table(spark, awkward_dir, SCANS_TOPIC).select(
        "delivery_zone", "scanned_at", "record_id"
    )
    window_expr = f"{aggregate}(record_id) OVER (PARTITION BY delivery_zone ORDER BY scanned_at {direction}) AS result"
    descending = direction == "DESC"
    bucketed_df = running(
        scans_df,
        ["delivery_zone"],
        "scanned_at",
        aggregate,
        "record_id",
        "result",
        backwards=descending,
    )
    assert_same_rows(bucketed_df, scans_df.selectExpr("*", window_expr))


def test_mark_late_does_not_shuffle_event_log(spark, awkward_dir, settings, plan_of):
    settings(NO_BROADCAST_CONF)
    assert "hashpartitioning" not in plan_of(mark_late(read_log(spark, awkward_dir)))


def test_predicates_are_pushed_down_and_columns_are_pruned(spark, awkward_dir, plan_of):
    assert f"EqualTo(seller_id,{store.BUSIEST_SELLER})" in plan_of(
        store.lookup_seller_sla(spark, awkward_dir)
    )
    sla_plan = plan_of(view_jobs.fulfillment_sla(spark, awkward_dir))
    assert "EqualTo(status,delivered)" in sla_plan
    assert "city" not in sla_plan


def test_worst_zones_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    assert "WindowGroupLimit" in plan_of(analytics.worst_zones(spark, awkward_dir))


def test_work_dirs_are_unique_and_on_shared_storage(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert resolve_work_dir(spark, "job").startswith(checkpoint_dir)
    assert resolve_work_dir(spark, "job") != resolve_work_dir(spark, "job")
    assert resolve_work_dir(spark, "job", "hdfs://out/") == "hdfs://out"
