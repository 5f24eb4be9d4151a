"""Forecast daily departures per city over a four-week horizon.

Most cities have too few trips to model individually, so the forecast is top-down: recent fleet-wide volume is
multiplied by seasonal and day-of-week factors, then allocated to cities by their historical share.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.scratch import materialize_with_metrics

FORECAST_START_DATE = date(2023, 12, 4)
HORIZON_DAYS = 28

# Use whole weeks so that the compared windows cover the same weekdays.
RECENT_DAYS = 56
YEAR_DAYS = 364
# Pseudocount that shrinks a factor toward 1 when observed counts are small.
PRIOR_DEPARTURES = 20


def forecast_city_departures(
    spark: SparkSession,
    source: FleetSource,
    cutoff: date = FORECAST_START_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual daily departures per city from `cutoff` onward, training only on earlier trips."""
    fleet = Fleet.open(spark, source)
    # `day` is the offset from the cutoff, so it is negative for all historical dates.
    counts = (
        fleet.trips.join(fleet.routes, "route_id")
        .groupBy(
            F.col("origin_city").alias("city"),
            F.datediff("started_at", F.lit(cutoff)).alias("day"),
        )
        .agg(F.count("*").alias("departures"))
    )
    counts, metrics = materialize_with_metrics(
        counts, "departures", history_days=-F.least(F.min("day"), F.lit(-1))
    )
    # Apply time decay to city shares: a departure's weight falls to 1/2 after one year and 1/5 after two.
    history = counts.filter("day < 0").withColumn(
        "weight", F.expr(f"departures / (1 + pow(day / {YEAR_DAYS}, 2))")
    )
    fleet_forecast, total_weight = _forecast_fleet_departures(
        history, metrics["history_days"], horizon_days
    )
    return (
        history.groupBy("city")
        .agg((F.sum("weight") / total_weight).alias("share"))
        .select(
            "city",
            "share",
            F.posexplode(F.lit(fleet_forecast)).alias("day", "fleet_forecast"),
        )
        .join(counts, ["city", "day"], "left")
        .select(
            "city",
            F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
            F.expr("coalesce(departures, 0) AS departures"),
            F.expr("share * fleet_forecast AS forecast"),
        )
    )


def _forecast_fleet_departures(
    history: DataFrame, history_days: int, horizon_days: int
) -> tuple[list[float], float | None]:
    """Return the fleet-wide forecast for each day of the horizon and the sum of the historical weights."""
    day = F.col("day")
    # Shift the cutoff back by whole years to get a matching lookback window and horizon in each prior year.
    relative_day = F.pmod(day + RECENT_DAYS, F.lit(YEAR_DAYS)) - RECENT_DAYS
    shifted_cutoff = day - relative_day
    in_full_prior_year = (shifted_cutoff < 0) & (
        shifted_cutoff - RECENT_DAYS >= -history_days
    )
    (
        total_weight,
        recent_total,
        prior_lookback_total,
        prior_horizon_total,
        *weekday_totals,
    ) = history.agg(
        F.sum("weight"),
        _sum_departures(day >= -RECENT_DAYS),
        _sum_departures(in_full_prior_year & (relative_day < 0)),
        _sum_departures(in_full_prior_year & relative_day.between(0, horizon_days - 1)),
        *(_sum_departures(F.pmod(day, F.lit(7)) == weekday) for weekday in range(7)),
    ).first()
    level = recent_total / min(RECENT_DAYS, history_days)
    seasonal_factor = _smoothed_ratio(
        prior_horizon_total, expected=prior_lookback_total * horizon_days / RECENT_DAYS
    )
    weekday_factors = [
        _smoothed_ratio(departures, expected=sum(weekday_totals) / 7)
        for departures in weekday_totals
    ]
    return [
        level * seasonal_factor * weekday_factors[offset % 7]
        for offset in range(horizon_days)
    ], total_weight


def _sum_departures(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("departures"))), F.lit(0))


def _smoothed_ratio(observed: float, expected: float) -> float:
    return (observed + PRIOR_DEPARTURES) / (expected + PRIOR_DEPARTURES)
