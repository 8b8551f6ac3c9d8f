"""Helpers for timestamps and the date keys derived from them.

Timestamps have no time zone. ``date_format`` and ``date_trunc`` are deliberately avoided: they convert these values
through the session time zone, which shifts timestamps that fall in a daylight saving gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    conv,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    to_date,
    when,
    year,
)

from tillstar.schemas import TIMESTAMP_NTZ

# Only sales strictly after this cutoff are loaded into the star schema.
DEFAULT_FLOOR = "2020-01-01"
# Sentinel value sent by the source when the sale time is unknown.
PLACEHOLDER_TIME = "1970-01-01 00:33:40"


def timestamp_literal(iso_string: str) -> Column:
    """Build a timestamp literal from an ISO date or datetime. Invalid input raises, whereas a cast might return null."""
    return lit(datetime.fromisoformat(iso_string).isoformat()).cast(TIMESTAMP_NTZ)


def sold_after(floor: str) -> Column:
    """Check whether ``event_time`` is strictly after the ``floor`` cutoff."""
    return col("event_time") > timestamp_literal(floor)


def event_date() -> Column:
    """Return the date of ``event_time``, aliased as ``event_date``."""
    return to_date("event_time").alias("event_date")


def day_key(timestamp: str | Column = "event_time") -> Column:
    """Return the day as a yyyymmdd integer."""
    return (
        year(timestamp).cast("bigint") * 10000
        + month(timestamp) * 100
        + dayofmonth(timestamp)
    )


def date_to_day_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def date_of_day_key(day: int) -> date:
    return date(day // 10000, day // 100 % 100, day % 100)


def hour_key(timestamp: str | Column = "event_time") -> Column:
    """Return the hour as a yyyymmddHH integer, the key of the date dimension."""
    return day_key(timestamp) * 100 + hour(timestamp)


def hour_key_to_day_key(hour_key_col: str = "date_key") -> Column:
    """Extract the yyyymmdd day key from an hour key."""
    return expr(f"`{hour_key_col}` div 100")


def hour_key_to_timestamp(hour_key_col: str = "date_key") -> Column:
    """Convert an hour key to the start of that hour, returning null if the key is invalid."""
    timestamp_str = regexp_replace(
        col(hour_key_col).cast("string"),
        r"^(\d{4})(\d\d)(\d\d)(\d\d)$",
        "$1-$2-$3 $4:00:00",
    )
    return when(col(hour_key_col) >= 10**9, timestamp_str.try_cast(TIMESTAMP_NTZ))


def hour_start(timestamp: str | Column = "event_time") -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast(TIMESTAMP_NTZ)
    )


def weekday_from_sunday(timestamp: str | Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS', truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def received_at(document_id_col: str = "mongo_id") -> Column:
    """Extract the UTC receipt time from a document ID's first eight hex digits, or null if it has no such prefix."""
    epoch_seconds = conv(substring(document_id_col, 1, 8), 16, 10).cast("bigint")
    received_timestamp = timestamp_add(
        "SECOND", epoch_seconds, timestamp_literal("1970-01-01")
    )
    return when(col(document_id_col).rlike("^[0-9a-fA-F]{8}"), received_timestamp)
