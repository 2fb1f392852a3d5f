"""Date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def time_bucket_start(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the start of the time bucket containing ``timestamp``, in epoch microseconds."""
    return floor_to(F.unix_micros(timestamp), to_micros(bucket_size))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    day = timedelta(days=1)
    return F.date_from_unix_date(
        (time_bucket_start(timestamp, day) / to_micros(day)).cast("int")
    )


def is_later_by(timestamp: Column, reference: Column, gap: timedelta) -> Column:
    """Check whether ``timestamp`` is strictly more than ``gap`` after ``reference``."""
    return F.unix_micros(timestamp) - F.unix_micros(reference) > to_micros(gap)
