"""Column expressions for driver, fuel and workshop labour costs."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions.durations import days_crossed, hours_crossed

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class Rates:
    """Cost parameters not stored in any table: paid hours per workshop day and fuel price per litre."""

    hours_per_day: int = 8
    fuel_price: Decimal = Decimal(100)


STANDARD_RATES = Rates()


def driving_hours() -> Column:
    """Return a trip's paid hours, counted as hour boundaries crossed."""
    return hours_crossed("started_at", "ended_at")


def task_days() -> Column:
    """Return a repair task's duration, counted as day boundaries crossed."""
    return days_crossed("started_at", "ended_at")


def workshop_hours(rates: Rates) -> Column:
    """Return a repair task's paid hours, charging a full working day per task day."""
    return task_days().cast("bigint") * rates.hours_per_day


def driver_cost() -> Column:
    """Return the driver cost of a trip. Requires the driver's `hourly_rate` to be joined in."""
    return driving_hours() * F.col("hourly_rate")


def labour_cost(rates: Rates) -> Column:
    """Return the labour cost of a repair task. Requires the mechanic's `hourly_rate` to be joined in."""
    return workshop_hours(rates) * F.col("hourly_rate")


def fuel_cost(litres: Column, rates: Rates) -> Column:
    return litres * F.lit(rates.fuel_price)


def money_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null (an empty sum) with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sums(*columns: str) -> list[Column]:
    """Sum each money column, keeping its original name."""
    return [money_total(F.sum(column)).alias(column) for column in columns]


def control_total(amount_expr: str | None) -> Column:
    """Return an aggregate that sums a SQL expression, or null for a table that has no amount."""
    return (
        money_total(F.sum(F.expr(amount_expr)))
        if amount_expr
        else F.lit(None).cast(MONEY_TOTAL_TYPE)
    ).alias("control_total")
