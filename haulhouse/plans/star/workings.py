"""Intermediate results of the booked fact tables, for auditing and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import (
    STANDARD_RATES,
    Rates,
    fuel_cost,
    money_sums,
    money_total,
)
from haulhouse.functions.periods import with_year_and_period, year_and_period
from haulhouse.plans import ledger
from haulhouse.plans.star import booked, corrected
from haulhouse.plans.star.tables import FACT_TRIP
from haulhouse.sources.fleet import Fleet, FleetSource

ACCOUNTS = ["revenue", "driver_cost", "fuel_cost", "maintenance_cost"]


def order_downtime(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Return truck downtime in days per work order and booked period.

    Downtime runs from the earliest start to the latest end of the order's tasks, including gaps. An order whose tasks
    end in two periods has a row in each.
    """
    fleet = Fleet.open(spark, source)
    downtimes = ledger.with_model(
        booked.order_downtimes(fleet, booked.periods_with_trips(fleet)), fleet, "inner"
    )
    return downtimes.select(
        "order_id", *year_and_period(), "truck_id", "model_id", "brand", "downtime_days"
    )


def trip_costs(
    spark: SparkSession, source: FleetSource, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Return the booked trip fact's costs with trip counts and litres of fuel used, without reading packages."""
    fleet = Fleet.open(spark, source)
    costs_df = (
        booked.booked_trips(fleet, booked.periods_with_trips(fleet))
        .groupBy(FACT_TRIP.key)
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("fuel_used").alias("fuel_used"),
            *money_sums("driver_cost"),
        )
        .withColumn("fuel_cost", money_total(fuel_cost(F.col("fuel_used"), rates)))
    )
    return _filter_branded_trucks(costs_df, fleet)


def trip_revenue(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Return booked revenue per trip fact key and route price. The fact keeps only the revenue at the highest price."""
    fleet = Fleet.open(spark, source)
    by_price_df = booked.trip_cells_by_price(
        fleet, booked.periods_with_trips(fleet)
    ).filter("revenue IS NOT NULL")
    revenue = money_total("revenue").alias("revenue")
    return _filter_branded_trucks(
        by_price_df.select(*FACT_TRIP.key, "route_price", revenue), fleet
    )


def _filter_branded_trucks(df: DataFrame, fleet: Fleet) -> DataFrame:
    return with_year_and_period(booked.join_truck_brand(df, fleet).select(df.columns))


def restatement(
    spark: SparkSession, source: FleetSource, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Return the booked and corrected revenue and costs per period, with the difference between them."""
    fleet = Fleet.open(spark, source)
    periods = booked.periods_with_trips(fleet)
    maintenance_df = booked.maintenance_fact(fleet, periods, rates).withColumnRenamed(
        "cost", "maintenance_cost"
    )
    booked_df = booked.trip_fact(fleet, periods, rates).unionByName(
        maintenance_df, allowMissingColumns=True
    )
    corrected_df = corrected.account_totals(
        fleet, ["period_id", "truck_id"], rates
    ).join(fleet.trucks, "truck_id")
    return with_year_and_period(
        _sum_by_account(booked_df, "booked")
        .unionByName(
            _sum_by_account(corrected_df, "corrected"), allowMissingColumns=True
        )
        .groupBy("period_id", "account")
        .agg(*money_sums("booked", "corrected"))
        .withColumn("overstated_by", money_total(F.expr("booked - corrected")))
    )


def _sum_by_account(df: DataFrame, value_column: str) -> DataFrame:
    return (
        df.groupBy("period_id")
        .agg(*money_sums(*ACCOUNTS))
        .unpivot("period_id", ACCOUNTS, "account", value_column)
    )
