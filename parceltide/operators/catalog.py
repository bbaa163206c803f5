"""Metadata for the five views, used by jobs that process views generically."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ALERT_WINDOW,
    HEALTH_WINDOW,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    SLA_KEY,
    SLA_WINDOW,
    TOPICS,
    ZONE_WINDOW,
)
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import utc_day
from parceltide.operators import views
from parceltide.operators.events import stack_tables, time_column


@dataclass(frozen=True, eq=False)
class View:
    """Definition of a view as a keyed table.

    ``reads`` maps each source topic to its required columns, in the order of ``compute``'s arguments.
    The first topic determines window assignment: a row depends on that topic's events starting
    ``span`` before the window's ``end``. ``total`` is the SQL aggregate that summarises the view in reports.
    """

    name: str
    reads: Mapping[str, tuple[str, ...]]
    compute: Callable[..., DataFrame]
    keys: tuple[str, ...]
    span: timedelta
    total: str
    end: str = "window_end"


_ORDER_COLUMNS = ("order_id", "seller_id", "product_category", "state_code")
_ACTIVITY_COLUMNS = ("seller_id", "state_code", "activity_type", "review_score")

FULFILLMENT_SLA = View(
    name="fulfillment_sla",
    reads={
        ORDERS_TOPIC: (
            *_ORDER_COLUMNS,
            "sla_deadline_at",
            "is_injected_fault",
            "fault_type",
        ),
        SCANS_TOPIC: ("order_id", "status", "is_final"),
    },
    compute=views.fulfillment_sla,
    keys=SLA_KEY,
    span=SLA_WINDOW,
    total="sum(within_sla_count)",
)
SELLER_HEALTH = View(
    name="seller_health",
    reads={ACTIVITY_TOPIC: _ACTIVITY_COLUMNS},
    compute=views.seller_health,
    keys=views.HEALTH_KEY,
    span=HEALTH_WINDOW,
    total="sum(activity_event_count)",
)
SELLER_ALERTS = View(
    name="seller_alerts",
    reads={ACTIVITY_TOPIC: _ACTIVITY_COLUMNS},
    compute=lambda activity: views.seller_alerts(views.seller_health(activity)),
    keys=("alert_window_end", "seller_id", "state_code", "previous_state_code"),
    span=2 * HEALTH_WINDOW,
    total="count(DISTINCT seller_id)",
    end="alert_window_end",
)
# Orders can be resent with different content, so only the full row uniquely identifies an alert.
LATE_SHIPMENTS = View(
    name="late_shipments",
    reads={
        ORDERS_TOPIC: _ORDER_COLUMNS,
        SHIPMENTS_TOPIC: ("order_id", "shipment_id", "actual_pickup_at"),
    },
    compute=views.distinct_late_shipments,
    keys=(
        "window_start",
        "window_end",
        *_ORDER_COLUMNS,
        "order_placed_at",
        "pickup_at",
        "shipment_id",
    ),
    span=ALERT_WINDOW,
    total="count_if(alert_status = 'late_pickup')",
)
ZONE_STATUS = View(
    name="zone_status",
    reads={SCANS_TOPIC: ("delivery_zone", "status", "is_final")},
    compute=views.zone_status,
    keys=views.ZONE_KEY,
    span=ZONE_WINDOW,
    total="sum(delivered_count)",
)

ALL_VIEWS = (FULFILLMENT_SLA, SELLER_HEALTH, SELLER_ALERTS, LATE_SHIPMENTS, ZONE_STATUS)
PRIMARY_VIEWS = (FULFILLMENT_SLA, SELLER_HEALTH, LATE_SHIPMENTS, ZONE_STATUS)


def get_required_columns(selected_views: Iterable[View]) -> dict[str, list[str]]:
    """Map each topic read by the given views to the columns they require."""
    sources = [source for view in selected_views for source in view.reads.items()]
    required = {
        topic: [
            name
            for source_topic, names in sources
            if source_topic == topic
            for name in names
        ]
        for topic in TOPICS
    }
    return {
        topic: list(dict.fromkeys([time_column(topic), *names]))
        for topic, names in required.items()
        if names
    }


def daily_totals(tables: Mapping[View, DataFrame]) -> DataFrame:
    """Compute each view's row count and total, grouped by the UTC day of the window end."""
    totals_by_view = {
        view.name: df.groupBy(utc_day(view.end).alias("day")).agg(
            *aliased_columns(row_count="count(*)", total=view.total)
        )
        for view, df in tables.items()
    }
    return stack_tables(totals_by_view, "view_name")


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register the four event tables and the five views as temporary views for ``spark.sql``."""
    for topic, events in tables.items():
        events.createOrReplaceTempView(topic)
    for view in ALL_VIEWS:
        view.compute(*(tables[topic] for topic in view.reads)).createOrReplaceTempView(
            view.name
        )
