"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each is a parenthesised relation or an expression."""

from parceltide.domain import SCANS_TOPIC, TOPICS

SLA_KEY_COLUMNS = "window_start, seller_id, product_category, state_code"


def time_bucket(time_col: str, interval: str = "1 HOUR") -> str:
    """Return SQL for the start of the tumbling window that contains ``time_col``."""
    return f"time_bucket(INTERVAL {interval}, {time_col})"


def day(time_col: str) -> str:
    """Return SQL for the UTC date of ``time_col``."""
    return f"CAST({time_col} AT TIME ZONE 'UTC' AS DATE)"


def week(time_col: str) -> str:
    """Return SQL for the Monday on or before ``time_col``, in UTC."""
    return f"CAST(date_trunc('week', {day(time_col)}) AS DATE)"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage, rounded half up to two decimal places using exact arithmetic."""
    return f"((20000 * ({numerator}) + {denominator}) // nullif(2 * ({denominator}), 0))::DOUBLE / 100"


def null_safe_equals(left: str, right: str, columns: str = SLA_KEY_COLUMNS) -> str:
    """Build a null-safe join condition."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def event_time_column(topic: str) -> str:
    """Return the name of a topic's event-time column."""
    return "scanned_at" if topic == SCANS_TOPIC else "event_time"


def with_drop_reason(
    relation: str,
    time_col: str,
    lag: str = "5 MINUTE",
    arrival_col: str = "produced_at",
) -> str:
    """Add ``watermark_at`` and a drop ``reason`` to one topic's rows. The reason is null for admitted rows."""
    return f"""(
        SELECT *, CASE WHEN {time_col} IS NULL OR {arrival_col} IS NULL THEN 'no_time'
                       WHEN {time_col} < watermark_at THEN 'late' END AS reason
        FROM (SELECT *, CASE WHEN {arrival_col} IS NOT NULL THEN
                            max({time_col}) OVER (ORDER BY epoch({time_bucket(arrival_col)}) NULLS LAST
                                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                            - INTERVAL {lag} END AS watermark_at
              FROM {relation}))"""


def admitted_events(topic: str, lag: str = "5 MINUTE") -> str:
    """Select the rows of a topic that pass the streaming watermark filter."""
    return f"(SELECT * FROM {with_drop_reason(topic, event_time_column(topic), lag)} WHERE reason IS NULL)"


def eligible_orders(orders: str = "order_placed") -> str:
    """Select the orders that count towards the SLA and add ``window_start``."""
    return f"""(
        SELECT *, {time_bucket("event_time", "5 MINUTE")} AS window_start FROM {orders}
        WHERE event_time IS NOT NULL
          AND NOT (fault_type IS NOT DISTINCT FROM 'null_field' AND coalesce(is_injected_fault, true)))"""


def deliveries(scans: str = "delivery_update") -> str:
    """Select the final scans with status ``delivered``."""
    return f"(SELECT * FROM {scans} WHERE is_final AND status = 'delivered')"


def first_deliveries(key: str) -> str:
    """Select the earliest delivery time per order or shipment."""
    return f"(SELECT {key}, min(scanned_at) AS delivered_at FROM {deliveries()} GROUP BY ALL)"


def deduplicated(topic: str) -> str:
    """Deduplicate a topic to one row per event, with the event's original row count in ``copies``."""
    partition_clause = (
        "PARTITION BY event_id, CASE WHEN event_id IS NULL THEN record_id END"
    )
    return f"""(
        SELECT *, count(*) OVER ({partition_clause}) AS copies FROM {topic}
        QUALIFY row_number() OVER (
            {partition_clause} ORDER BY coalesce(fault_type IN ('duplicate', 'requeue'), false), record_id) = 1)"""


def latest_sla_rows(relation: str) -> str:
    """Select the latest row for each key of an SLA table."""
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {SLA_KEY_COLUMNS} ORDER BY window_end DESC, insert_id DESC) = 1)"""


def fault_sample_value(salt: str) -> str:
    """Return SQL for the salted hash of ``event_id`` used to sample faults deterministically."""
    return f"('0x' || left(md5('42:{salt}:' || event_id), 8))::BIGINT"


def fault_condition(fault: str, rate: float | str) -> str:
    """Build a predicate that is true for events sampled for ``fault`` at the given rate."""
    return f"coalesce({fault_sample_value(fault)} / 4294967296 < {rate}, false)"


def union_by_name(queries) -> str:
    """Union queries by column name, keeping duplicates."""
    return "(" + " UNION ALL BY NAME ".join(f"({query})" for query in queries) + ")"


ALL_EVENTS = union_by_name(
    f"SELECT '{topic}' AS topic, {event_time_column(topic)} AS row_time, * FROM {topic}"
    for topic in TOPICS
)

DISTINCT_ORDERS = """(
    SELECT * FROM order_placed WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_id) = 1)"""

DISTINCT_SHIPMENTS = """(
    SELECT * FROM shipment_created WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY record_id) = 1)"""
