"""Booked accounts for selected periods, computed from only those periods' trips and tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import STANDARD_RATES, Rates, money_sums
from haulhouse.functions.periods import with_year_and_period
from haulhouse.plans.star import booked
from haulhouse.plans.star.job import store_star
from haulhouse.plans.star.tables import DIM_PERIOD
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir

CALENDAR = "calendar"


def period_accounts(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    periods: str = "true",
    rates: Rates = STANDARD_RATES,
) -> DataFrame:
    """Report each truck's booked revenue, costs and maximum downtime for the selected periods (all by default).

    `periods` is a SQL predicate on `dim_period`, such as "period = '3Q' AND year >= 2022". That dimension is persisted
    in the warehouse and reused until the trips change. On tables written by `colocate_tables`, joining to it triggers
    dynamic partition pruning, so trip and order task files from other periods are not read.
    """
    fleet = Fleet.open(spark, source)
    calendar = store_star(
        fleet,
        Layer(spark, warehouse_dir, CALENDAR),
        only=[DIM_PERIOD.name],
        resume=True,
    )
    selected_periods = calendar.read(DIM_PERIOD).filter(periods)
    keys = ["period_id", "truck_id"]
    trips = booked.trip_fact(fleet, selected_periods, rates).select(
        *keys, "revenue", "driver_cost", "fuel_cost"
    )
    maintenance = booked.maintenance_fact(
        fleet, selected_periods, rates
    ).withColumnRenamed("cost", "maintenance_cost")
    facts = trips.unionByName(
        maintenance.select(*keys, "maintenance_cost", "downtime_days"),
        allowMissingColumns=True,
    )
    amount_sums = money_sums("revenue", "driver_cost", "fuel_cost", "maintenance_cost")
    return with_year_and_period(
        facts.groupBy(keys).agg(
            *amount_sums, F.max("downtime_days").alias("max_downtime_days")
        )
    )
