"""Delivery network analytics: carrier performance, and delivery failures and feed gaps by zone."""

from datetime import timedelta

from pyspark.sql import DataFrame

from parceltide.domain import UNKNOWN_ZONE
from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.times import (
    HOUR,
    SECOND,
    elapsed,
    elapsed_whole,
    floor_to,
    to_micros,
    utc_day,
    utc_week,
)
from parceltide.operators.dedup import distinct_shipments
from parceltide.operators.deliveries import first_deliveries
from parceltide.operators.joins import lookup

_IN_KNOWN_ZONE = f"delivery_zone <> '{UNKNOWN_ZONE}'"


def carrier_performance(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Aggregate deliveries, late deliveries and average transit hours by carrier and pickup week."""
    late_count_sql = "count_if(delivered_at > estimated_delivery_at)"
    return (
        distinct_shipments(
            shipments, "carrier_code", "actual_pickup_at", "estimated_delivery_at"
        )
        .join(first_deliveries(scans, "shipment_id"), "shipment_id", "left")
        .withColumn("hours", elapsed("actual_pickup_at", "delivered_at", HOUR))
        .groupBy("carrier_code", utc_week("actual_pickup_at").alias("week_start"))
        .agg(
            *aliased_columns(
                shipment_count="count(*)",
                delivered_count="count(delivered_at)",
                late_count=late_count_sql,
                late_rate=f"try_divide({late_count_sql}, count(delivered_at, estimated_delivery_at))",
                avg_transit_hours="avg(IF(hours >= 0, hours, NULL))",
            )
        )
    )


def worst_zones(scans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` zones by failed attempts and returns, breaking ties by fewest deliveries."""
    rank_window = (
        "PARTITION BY day ORDER BY failure_count DESC, delivered_count, delivery_zone"
    )
    return (
        scans.filter(f"{_IN_KNOWN_ZONE} AND {all_not_null_sql('scanned_at')}")
        .filter("status IN ('delivered', 'failed_attempt', 'returned')")
        .groupBy(utc_day("scanned_at").alias("day"), "delivery_zone")
        .agg(
            *aliased_columns(
                failure_count="count_if(status <> 'delivered')",
                delivered_count="count_if(status = 'delivered')",
            )
        )
        .filter("failure_count > 0")
        .selectExpr(
            "day",
            f"row_number() OVER ({rank_window}) AS position",
            "delivery_zone",
            "failure_count",
            "delivered_count",
            "failure_count / (failure_count + delivered_count) AS failure_share",
        )
        .filter(f"position <= {top_n}")
    )


def find_zone_feed_gaps(
    scans: DataFrame, min_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find gaps of at least ``min_gap`` in each zone's feed and count the scans made during them but sent later.

    Time is divided into buckets of length ``min_gap``. No qualifying gap fits within a bucket, so a zone's
    timeline needs only the first and last send time per bucket, regardless of scan volume.
    """
    bucket_keys = ["delivery_zone", "cell"]
    sent_scans = scans.filter(f"{_IN_KNOWN_ZONE} AND {all_not_null_sql('produced_at')}")
    # Include each scan's event-time bucket in the timeline so the scan can be joined to its gap.
    unpivot_times_sql = "stack(2, produced_at, produced_at, least(scanned_at, produced_at), NULL) AS (seen_at, sent_at)"
    prior_buckets_window = "PARTITION BY delivery_zone ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    timeline = (
        sent_scans.selectExpr("delivery_zone", unpivot_times_sql)
        .withColumn("cell", floor_to("seen_at", min_gap))
        .groupBy(*bucket_keys)
        .agg(*aliased_columns(first_sent="min(sent_at)", last_sent="max(sent_at)"))
        .selectExpr("*", f"max(last_sent) OVER ({prior_buckets_window}) AS sent_before")
    )
    gaps = timeline.filter(
        f"unix_micros(first_sent) - unix_micros(sent_before) >= {to_micros(min_gap)}L"
    ).selectExpr(
        "delivery_zone", "sent_before AS silent_from", "first_sent AS silent_until"
    )
    delayed_counts = (
        sent_scans.filter("scanned_at < produced_at")
        .groupBy("delivery_zone", "scanned_at")
        .agg(*aliased_columns(scans="count(DISTINCT record_id)"))
        .withColumn("cell", floor_to("scanned_at", min_gap))
    )
    gap_start_sql = """CASE WHEN first_sent IS NULL OR scanned_at < first_sent THEN sent_before
                           WHEN scanned_at > last_sent THEN last_sent END"""
    queued_counts = (
        lookup(delayed_counts, timeline, bucket_keys, "inner")
        .selectExpr("delivery_zone", "scans", f"{gap_start_sql} AS silent_from")
        .filter(all_not_null_sql("silent_from"))
        .groupBy("delivery_zone", "silent_from")
        .agg(*aliased_columns(queued="sum(scans)"))
    )
    return (
        gaps.join(queued_counts, ["delivery_zone", "silent_from"], "left")
        .withColumn(
            "silent_seconds", elapsed_whole("silent_from", "silent_until", SECOND)
        )
        .selectExpr("* EXCEPT (queued)", "coalesce(queued, 0) AS queued_scans")
    )
