"""Date and time helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
_SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def utc_midnight(day: date) -> Column:
    """Return the start of ``day`` in UTC as a constant timestamp, allowing predicate pushdown."""
    return F.timestamp_seconds(F.lit((day - _EPOCH).days * _SECONDS_PER_DAY))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def more_than_minutes_apart(
    earlier: Column | str, later: Column | str, minutes: int
) -> Column:
    """Check whether ``later`` is over ``minutes`` after ``earlier``, at microsecond precision."""
    return F.unix_micros(later) - F.unix_micros(earlier) > minutes * MICROS_PER_MINUTE


def time_bucket_start(instant: Column | str, minutes: int) -> Column:
    """Return the start of a timestamp's tumbling window of ``minutes``, in epoch microseconds."""
    micros = F.unix_micros(instant)
    return micros - F.pmod(micros, F.lit(minutes * MICROS_PER_MINUTE))
