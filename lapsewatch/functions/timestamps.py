"""Timestamp column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout of order date text: yyyy-MM-dd HH:mm:ss, nothing around it.
STRICT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
STRICT_TIMESTAMP_LENGTH = 19


def parse_strict_timestamp(col: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ, or null unless it is exactly ``yyyy-MM-dd HH:mm:ss``.

    No trimming, no ``T`` separator, no date-only or day-first forms. The length test
    also rejects a trailing line break, which a regex ``$`` would accept. ``try_cast``
    turns impossible calendar values (day 30 of February, hour 24) into null instead
    of failing under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    well_formed = (F.length(c) == STRICT_TIMESTAMP_LENGTH) & c.rlike(STRICT_TIMESTAMP_PATTERN)
    return F.when(well_formed, c.try_cast("timestamp_ntz"))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` floored to whole 24-hour days.

    Unlike ``datediff``, which counts calendar midnights, 23:00 to 01:00 two days later
    is one day.
    """
    return F.timestamp_diff("DAY", start, end)


def plus_one_day(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c + F.expr("INTERVAL 1 DAY")


def epoch_seconds(col: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
            / F.lit(1_000_000.0))
