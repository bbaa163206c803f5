"""Event-time timeout alerts for unshipped orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltide.domain import ORDERS_TOPIC, SHIPMENTS_TOPIC, SHIPPING_LIMIT
from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.times import (
    MICROSECOND,
    timestamp_literal,
    shift_micros,
    shift,
)
from parceltide.sources.tables import KeyedTable
from parceltide.streaming.job import StreamingJob


class UnshippedAlerts(StreamingJob):
    """Maintains one alert per order that was not shipped within ``limit`` of being placed.

    The state store tracks when each order was placed and shipped. Stream time is the maximum event
    time read. Each batch evaluates the orders it updated and those that became due as it advanced
    stream time; the latter are all in the last few writes of :attr:`orders`.
    """

    output_mode = "update"
    keeps_state = True

    def __init__(
        self, spark: SparkSession, folder: str, limit: timedelta = SHIPPING_LIMIT
    ):
        super().__init__(spark, folder)
        self.limit = limit
        self.settings = {"limit": limit}
        self.orders = self.writes(
            KeyedTable(spark, f"{folder}/order_times", ["order_id"], time="due_at")
        )
        self.alerts = self.writes(
            KeyedTable(spark, f"{folder}/unshipped_alerts", ["order_id"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        placed_at = f"min(IF(topic = '{ORDERS_TOPIC}', event_time, NULL))"
        time_aggs = aliased_columns(
            order_placed_at=placed_at,
            due_at=shift(placed_at, self.limit),
            shipped_at=f"min(IF(topic = '{SHIPMENTS_TOPIC}', event_time, NULL))",
            last_event_at="max(event_time)",
        )
        return (
            stream.filter(all_not_null_sql("order_id", "event_time"))
            .groupBy("order_id")
            .agg(*time_aggs)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store_stateful(batch, batch_id, self.orders, {"clock": "last_event_at"})
        prev_time, now = (
            self.orders.marks(write_id).get("clock")
            for write_id in (batch_id - 1, batch_id)
        )
        is_late = "shipped_at IS NULL OR shipped_at > due_at"
        due_at = F.col("due_at")
        newly_overdue = (
            self.orders.read(since=shift_micros(prev_time, MICROSECOND))
            .filter(due_at <= timestamp_literal(now))
            .filter(is_late)
        )
        updated_orders = self.orders.history(batch_id, batch_id).filter(
            due_at <= timestamp_literal(prev_time)
        )
        alerts = newly_overdue.union(
            updated_orders.selectExpr(*newly_overdue.columns)
        ).selectExpr(
            "* EXCEPT (last_event_at)",
            "IF(shipped_at IS NULL, 'open', 'shipped_late') AS alert_status",
            f"NOT ({is_late}) AS _deleted",
        )
        self.alerts.upsert(alerts, batch_id)

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read()
