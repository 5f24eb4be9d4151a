"""The company's four-month periods: 1Q is January-April, 2Q May-August and 3Q September-December.

A period id is the year followed by the period number, so 20232 is 2Q of 2023. It is derived from the timestamp
alone, so fact tables can be keyed and partitioned without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS_PER_PERIOD = 4
PERIODS_PER_YEAR = 3


def period_of(timestamp: Column | str) -> Column:
    """Return the id of the period containing a date or timestamp."""
    # Shift right by 2 to divide by four months. Division is nullable, so Spark would add a null check for every row.
    return F.year(timestamp) * 10 + F.shiftright(F.month(timestamp) - 1, 2) + 1


def period_year(period_id: Column) -> Column:
    return F.floor(period_id / 10).cast("int")


def period_number(period_id: Column) -> Column:
    return F.pmod(period_id, F.lit(10))


def period_label(period_id: Column) -> Column:
    return F.concat(period_number(period_id).cast("string"), F.lit("Q"))


def period_start(period_id: Column) -> Column:
    """Return the first date of the period."""
    first_month = (period_number(period_id) - 1) * MONTHS_PER_PERIOD + 1
    return F.make_date(period_year(period_id), first_month, F.lit(1))


def period_end(period_id: Column) -> Column:
    """Return the last date of the period."""
    last_month = period_number(period_id) * MONTHS_PER_PERIOD
    return F.last_day(F.make_date(period_year(period_id), last_month, F.lit(1)))


def period_serial(period_id: Column) -> Column:
    """Return a sequence number that increases by exactly one per period, including across years."""
    return period_year(period_id) * PERIODS_PER_YEAR + period_number(period_id)


def is_past_closing(time_col: str) -> Column:
    """Check whether a timestamp is after 00:00 on its period's last day, i.e. under a day before the next period."""
    return period_of(
        F.expr(f"{time_col} + INTERVAL '23:59:59.999999' HOUR TO SECOND")
    ) != period_of(time_col)


def year_and_period() -> list[Column]:
    """Return the human-readable `year` and `period` columns derived from `period_id`."""
    period_id = F.col("period_id")
    return [
        period_year(period_id).alias("year"),
        period_label(period_id).alias("period"),
    ]


def with_year_and_period(df: DataFrame) -> DataFrame:
    """Replace `period_id` with `year` and `period` at the same column position."""
    period_index = df.columns.index("period_id")
    return df.select(
        *df.columns[:period_index], *year_and_period(), *df.columns[period_index + 1 :]
    )
