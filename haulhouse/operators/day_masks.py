"""Encode date ranges as one bitmask per calendar month.

Overlapping ranges can then be merged with `bit_or`, which supports partial aggregation before the shuffle,
and each range expands to one row per month instead of one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_day_masks(ranges_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each range into one row per `month`, with bit d of `days` set if the range covers day d.

    Start and end dates are inclusive. Ranges that end before they start are dropped.
    """
    start_date = f"CAST({start_col} AS date)"
    end_date = f"CAST({end_col} AS date)"
    months_spanned = f"12 * (year({end_col}) - year({start_col})) + month({end_col}) - month({start_col})"
    first_day = f"day(greatest({start_date}, month))"
    last_day = f"day(least({end_date}, last_day(month)))"
    return (
        ranges_df.filter(f"{start_date} <= {end_date}")
        .withColumn("_step", F.expr(f"explode(sequence(0, {months_spanned}))"))
        .withColumn("month", F.expr(f"add_months(trunc({start_date}, 'month'), _step)"))
        .withColumn(
            "days", F.expr(f"shiftleft(2L, {last_day}) - shiftleft(1L, {first_day})")
        )
        .drop("_step")
    )


def explode_day_mask(masks_df: DataFrame, mask_expr: str, output_col: str) -> DataFrame:
    """Return one row for each date in `month` whose bit is set in `mask_expr`."""
    days_df = masks_df.withColumn("_day", F.expr("explode(sequence(1, 31))")).filter(
        f"bit_get({mask_expr}, _day) = 1"
    )
    return days_df.withColumn(output_col, F.expr("date_add(month, _day - 1)")).drop(
        "_day"
    )
