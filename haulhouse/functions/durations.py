"""Differences between local timestamps.

Pay and downtime count calendar boundaries crossed rather than elapsed time. All results are negative when
the end precedes the start, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def days_crossed(start: Column | str, end: Column | str) -> Column:
    """Count the day boundaries between two timestamps, so same-day work counts as 0 days."""
    return F.datediff(end, start)


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries between two timestamps, so 10:59 to 11:01 counts as 1."""
    return days_crossed(start, end).cast("bigint") * 24 + F.hour(end) - F.hour(start)


def years_crossed(start: Column | str, end: Column | str) -> Column:
    """Count the year boundaries between two timestamps, so an age ignores the month and day of birth."""
    return F.year(end) - F.year(start)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return elapsed time truncated to seconds. Avoids `timestampdiff`, which applies the session's DST rules."""
    return (end - start).cast("bigint")


def hours_interval(hours: int) -> Column:
    """Return a day-time interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def time_bucket(timestamp: Column, width_hours: int) -> Column:
    """Return a timestamp's fixed-width bucket index; adding `width_hours` increases the index by exactly 1."""
    epoch_seconds = (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(24,6)"
    )
    return F.floor(
        F.floor(epoch_seconds).cast("bigint") / (width_hours * SECONDS_PER_HOUR)
    )
