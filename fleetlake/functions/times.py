"""Time helpers as column expressions (session time zone pinned to UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to the hour (UTC)."""
    return F.date_trunc("hour", ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
