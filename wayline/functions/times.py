"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.functions.columns import ColumnOrName, floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400


def report_time() -> Column:
    """Return a report's event time: the vehicle timestamp, falling back to the message timestamp."""
    return F.coalesce("updated_at", "msg_time")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole milliseconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), 1_000)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_SECOND


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width `bucket_seconds` that contains `timestamp`."""
    return floor_div(F.unix_micros(timestamp), bucket_seconds * MICROS_PER_SECOND)


def time_bucket_start(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `bucket_seconds` since the epoch."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: ColumnOrName) -> Column:
    return F.pmod(time_bucket_index(timestamp, HOUR), F.lit(24)).cast("int")


def truncate_to_millis(timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def epoch_seconds_string(timestamp: ColumnOrName) -> Column:
    """Format `timestamp` as a string of whole epoch seconds, the format used for message keys."""
    return F.unix_seconds(timestamp).cast("string")


def timestamp_literal(epoch_micros: int) -> Column:
    """Create a timestamp literal from microseconds since the epoch."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))
