"""UTC time bucketing, computed from epoch values so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round towards negative infinity."""
    return value - F.pmod(value, step)


def bucket_start(time: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned bucket of width ``bucket_seconds`` that contains ``time``."""
    return F.timestamp_seconds(floor_to_multiple(F.unix_seconds(time), bucket_seconds))


def bucket_index(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the bucket of width ``bucket_seconds`` that contains ``time``."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def to_utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(bucket_index(time, DAY).cast("int"))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def interval_micros(interval: str) -> Column:
    """Convert a watermark-style interval string, such as ``1 hour``, to microseconds."""
    return F.timestamp_diff(
        "MICROSECOND", _epoch(), _epoch() + F.lit(interval).cast("interval")
    )


def format_utc_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncated to seconds."""
    return F.timestamp_add("SECOND", F.unix_seconds(time), _epoch()).cast("string")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse the output of :func:`format_utc_timestamp`; null for an invalid date or time."""
    timestamp = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")
    )
    return F.when(~text.startswith("0000"), timestamp)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
