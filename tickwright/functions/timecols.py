"""Time column expressions: epochs, bucket starts, millisecond and nanosecond stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    us = F.unix_micros(_col(ts))
    return F.floor(us / F.lit(1_000_000)).cast("long")


def epoch_fraction(ts) -> Column:
    """Epoch seconds of a timestamp as a double, keeping microseconds."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def epoch_millis(ts) -> Column:
    """Whole epoch milliseconds of a timestamp, rounded down."""
    us = F.unix_micros(_col(ts))
    return F.floor(us / F.lit(1000)).cast("long")


def from_seconds(c) -> Column:
    return F.timestamp_seconds(_col(c).cast("long"))


def from_millis(c) -> Column:
    return F.timestamp_millis(_col(c).cast("long"))


def from_nanos(c) -> Column:
    return F.timestamp_micros(F.floor(_col(c).cast("decimal(38,0)") / F.lit(1000)).cast("long"))


def bucket_start_micros(ts, seconds) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, in epoch microseconds.

    Uses ``x - pmod(x, size)`` so the result is floored for any sign and stays
    exact integer arithmetic.  ``seconds`` may be a column.
    """
    us = F.unix_micros(_col(ts))
    size = (_col(seconds) if not isinstance(seconds, int) else F.lit(seconds)).cast("long") * F.lit(1_000_000)
    return us - F.pmod(us, size)


def bucket_start(ts, seconds) -> Column:
    """Bucket start as a timestamp (UTC)."""
    return F.timestamp_micros(bucket_start_micros(ts, seconds))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))
