"""Epoch-millisecond helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ms: Column | str) -> Column:
    """UTC calendar day (DATE) of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_start(ms: Column | str) -> Column:
    """Start instant (TIMESTAMP) of the UTC hour holding an epoch-millisecond value."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(MS_PER_HOUR)) * F.lit(3600))


def epoch_millis(ts: Column | str) -> Column:
    """A TIMESTAMP as whole milliseconds since the epoch, sub-millisecond part floored."""
    return F.unix_millis(_col(ts))
