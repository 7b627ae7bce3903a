"""Helpers for timestamps represented as Unix epoch seconds (UTC).

Jobs use integer timestamps because they are cheap to compare and subtract (``a < b``, ``b - a``) and keep results
independent of the session time zone. These functions handle conversion on input and output.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    pmod,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Patterns for yyyy-MM-dd H:mm:ss and yyyy-M-d. They check the format; the cast validates the field values.
TIME_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d?:\d\d:\d\d\z"
_UNPADDED_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _interval_since_epoch(timestamp_ntz: Column) -> Column:
    return (timestamp_ntz - expr(_EPOCH)).cast("interval second")


def is_valid_time(text: Column) -> Column:
    """Check whether the entire string is a valid yyyy-MM-dd H:mm:ss timestamp. Never returns null."""
    return text.rlike(TIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def parse_valid_time(text: Column) -> Column:
    """Convert a string already validated by ``is_valid_time`` to epoch seconds."""
    return _interval_since_epoch(text.try_cast("timestamp_ntz")).cast("bigint")


def parse_time(text: Column) -> Column:
    """Parse a timestamp string to epoch seconds, or return null if it is invalid."""
    return when(text.rlike(TIME_PATTERN), parse_valid_time(text))


def to_fractional_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds with microsecond precision."""
    return _interval_since_epoch(timestamp_ntz).cast("decimal(19,6)")


def to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds, rounding down."""
    return floor(to_fractional_epoch_seconds(timestamp_ntz)).cast("bigint")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return expr(_EPOCH) + (unix_micros(timestamp) * expr("0.000001BD")).cast(
        "interval second"
    )


def to_period_index(second: Column, length: int) -> Column:
    """Return the index of the ``length``-second period containing ``second``, counted from the epoch."""
    return floor(second / length)


def period_start(period: Column, length: int) -> Column:
    """Return the start timestamp for a period index."""
    return timestamp_seconds(period * length)


def epoch_seconds_to_date(second: Column) -> Column:
    return date_from_unix_date(to_period_index(second, DAY).cast("int"))


def hour_of(second: Column) -> Column:
    return pmod(to_period_index(second, HOUR), 24).cast("int")


def format_time(second: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss."""
    return (expr(_EPOCH) + second.cast("interval second")).cast("string")


def format_date(second: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd."""
    return epoch_seconds_to_date(second).cast("string")


def date_key(second: Column) -> Column:
    """Format epoch seconds as yyyyMMdd."""
    return translate(format_date(second), "-", "")


def date_hour_key(second: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd_HH."""
    return translate(substring_index(format_time(second), ":", 1), " ", "_")


def minute_key(second: Column) -> Column:
    """Format epoch seconds as yyyyMMddHHmm."""
    return translate(substring_index(format_time(second), ":", 2), "- :", "")


def parse_unpadded_date(text: Column) -> Column:
    """Parse a yyyy-M-d date with optional leading zeros, or return null if it is invalid."""
    return when(text.rlike(_UNPADDED_DATE_PATTERN), text.try_cast("date"))


def parse_date_key(text: Column) -> Column:
    """Parse a yyyyMMdd date, or return null if it is invalid."""
    digits = regexp_extract(text, r"^\d{8}\z", 0)
    return parse_unpadded_date(
        regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    )


def today() -> date:
    return datetime.now(UTC).date()


def day_before(day: date | None = None) -> date:
    """Return the day before ``day``, or yesterday (UTC) if it is omitted."""
    return (day or today()) - timedelta(days=1)
