"""UTC time arithmetic on epoch microseconds.

Unlike Spark's ``date_trunc``, ``to_date`` and interval addition, these helpers are independent of
the session time zone and daylight saving time.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Timestamps read from data use epoch microseconds, because Spark supports a wider date range than Python.
TimestampLike = datetime | int

# Timestamp format used in serialized events.
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# ISO 8601 datetime patterns: the common format, which Spark casts directly, and all supported variants.
_OFFSET = r"(Z|[+-]\d\d(?::?\d\d)?)"
_COMMON_ISO_PATTERN = rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_OFFSET}\z"
_CONSISTENT_SEPARATORS_PATTERN = (
    r"(?=\d{4}(?:-\d\d-\d\d.\d\d(?::\d\d)+|\d{4}.\d{4,6})(?![\d:]))"
)
_GENERAL_ISO_PATTERN = rf"\A{_CONSISTENT_SEPARATORS_PATTERN}(\d{{4}})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?{_OFFSET}?\z"


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time fields."""
    return datetime(*fields, tzinfo=timezone.utc)


def to_micros(value: TimestampLike | timedelta) -> int:
    """Convert a duration to microseconds or a timestamp to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or timezone.utc) - EPOCH
    return value if isinstance(value, int) else value // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def shift_micros(timestamp: TimestampLike | None, offset: timedelta) -> int | None:
    """Add ``offset`` to a timestamp and return epoch microseconds. Scalar version of :func:`shift`."""
    return None if timestamp is None else to_micros(timestamp) + to_micros(offset)


def floor_micros(timestamp: TimestampLike | None, window_size: timedelta) -> int | None:
    """Return a timestamp's window start in epoch microseconds. Scalar version of :func:`floor_to`."""
    return (
        None
        if timestamp is None
        else to_micros(timestamp) // to_micros(window_size) * to_micros(window_size)
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(timestamp: TimestampLike | None) -> Column:
    """Build a timestamp literal column."""
    return F.expr(
        f"timestamp_micros(bigint({'NULL' if timestamp is None else to_micros(timestamp)}))"
    )


def shift(time_col: str, offset: timedelta, multiplier: str = "1") -> Column:
    """Add ``offset * multiplier`` to a timestamp column."""
    return F.expr(
        f"timestamp_micros(unix_micros({time_col}) + {to_micros(offset)}L * ({multiplier}))"
    )


def _floor_micros_sql(time_col: str, window_size: timedelta) -> str:
    return f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {to_micros(window_size)}L))"


def floor_to(time_col: str, window_size: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window. Also handles timestamps before 1970."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(time_col, window_size)})")


def utc_day(time_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros_sql(time_col, DAY)} DIV {to_micros(DAY)}L))"
    )


def utc_week(time_col: str) -> Column:
    """Return the Monday on or before a timestamp's UTC date."""
    return F.trunc(utc_day(time_col), "week")


def elapsed(start: str, end: str, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional units."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / {to_micros(unit)}L")


def elapsed_whole(start: str, end: str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to a later ``end``."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) DIV {to_micros(unit)}L")


def parse_iso_time(column: str) -> Column:
    """Parse ISO 8601 datetime strings, returning null for other formats and invalid dates.

    Offsets are applied, a missing offset means UTC, and microsecond precision is preserved. A plain
    cast would also accept dates, years and padded strings, so the format is validated first.
    """
    normalized = rf"regexp_replace({column}, r'{_GENERAL_ISO_PATTERN}', r'$1-$2-$3T$4:$5:$6.$7\0$8')"
    with_seconds = f"replace({normalized}, ':.', ':00.')"
    with_offset = rf"regexp_replace({with_seconds}, r'(\.\d+)\z', '$1Z')"
    return F.expr(
        f"""try_cast(CASE WHEN {column} RLIKE r'{_COMMON_ISO_PATTERN}' THEN {column}
                          WHEN {column} RLIKE r'{_GENERAL_ISO_PATTERN}' THEN {with_offset} END AS TIMESTAMP_LTZ)"""
    )


def to_utc_instant(column: str, type_name: str) -> Column:
    """Convert a column of the given Spark type to timestamps, treating values without a time zone as UTC."""
    if type_name == "timestamp":
        return F.expr(column)
    if type_name in ("timestamp_ntz", "date"):
        units = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
        fields = ", ".join(
            f"extract({unit} FROM CAST({column} AS TIMESTAMP_NTZ))" for unit in units
        )
        return F.expr(f"make_timestamp_ltz({fields}, 'UTC')")
    if type_name == "string":
        return parse_iso_time(column)
    raise TypeError(f"Column {column} of type {type_name} does not hold times.")
