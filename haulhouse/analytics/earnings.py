"""Revenue and cost analytics by trip, route, age band and employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.functions.age_bands import age_band
from haulhouse.functions.costs import (
    MONEY_TOTAL_TYPE,
    STANDARD_RATES,
    Rates,
    driver_cost,
    driving_hours,
    fuel_cost,
    money_sums,
    money_total,
    workshop_hours,
)
from haulhouse.functions.periods import (
    period_of,
    period_serial,
    period_year,
    year_and_period,
)
from haulhouse.operators.running import (
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from haulhouse.plans import ledger
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.scratch import materialize


def trip_margin(
    spark: SparkSession, source: FleetSource, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Compute the revenue, costs and margin of every trip.

    Revenue is the route price plus package revenue, net of returns. Driver cost and margin are null if the driver is
    unknown. Trips with an unknown truck or route are included.
    """
    fleet = Fleet.open(spark, source)
    trips = fleet.trips.join(
        ledger.employees_keyed_by(fleet, "driver_id"), "driver_id", "left"
    )
    amounts = ledger.with_package_revenue(trips, fleet).select(
        "trip_id",
        money_total("package_revenue").alias("package_revenue"),
        money_total("revenue").alias("revenue"),
        driving_hours().alias("paid_hours"),
        driver_cost().cast(MONEY_TOTAL_TYPE).alias("driver_cost"),
        money_total(fuel_cost(F.col("fuel_used"), rates)).alias("fuel_cost"),
    )
    return amounts.withColumn(
        "margin", F.expr("revenue - driver_cost - fuel_cost").cast(MONEY_TOTAL_TYPE)
    )


def route_revenue(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Compute revenue per route and period, with its rank in the period and its period-over-period change.

    Trips on any known route are attributed to the period in which they end. Ties share a rank. The change is null
    if the route had no trips in the immediately preceding period.
    """
    fleet = Fleet.open(spark, source)
    # Both windows run over these aggregates, which have at most one row per route and period.
    totals = (
        ledger.with_package_revenue(fleet.trips, fleet)
        .groupBy("route_id", period_of("ended_at").alias("period_id"))
        .agg(F.count("*").alias("trip_count"), *money_sums("revenue"))
        .join(fleet.routes, "route_id")
    )
    rank_window = Window.partitionBy("period_id").orderBy(F.desc("revenue"))
    prior_window = (
        Window.partitionBy("route_id")
        .orderBy(period_serial(F.col("period_id")))
        .rangeBetween(-1, -1)
    )
    return totals.select(
        "route_id",
        *year_and_period(),
        "origin_city",
        "destination_city",
        "trip_count",
        "revenue",
        F.rank().over(rank_window).alias("revenue_rank"),
        (F.col("revenue") - F.max("revenue").over(prior_window))
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_change"),
    )


def route_price_history(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Rebuild each route's price history (SCD Type 2) from consecutive trips with the same price.

    `routes` stores only the current price, but each trip records the price charged. A version is valid from its first
    trip until the next version's first trip. Reverting to an earlier price creates a new version.
    """
    trips = Fleet.open(spark, source).trips.filter("route_id IS NOT NULL")
    order_cols = ["started_at", "trip_id"]
    trips_with_previous = with_running_aggregates(
        trips.select("route_id", *order_cols, "route_price"),
        "route_id",
        order_cols,
        previous=max_before(F.struct(*order_cols, "route_price")),
        later_trips=sum_after(F.lit(1)),
    )
    price_changes = trips_with_previous.filter(
        "route_price IS DISTINCT FROM previous.route_price"
    ).selectExpr(
        "route_id",
        *order_cols,
        "route_price",
        "coalesce(later_trips, 0) + 1 AS trips_from_here",
    )
    versions = with_running_aggregates(
        materialize(price_changes, "price-changes"),
        "route_id",
        order_cols,
        earlier_runs=sum_before(F.lit(1)),
        next_run=min_after(F.struct(*order_cols, "trips_from_here")),
    )
    return versions.selectExpr(
        "route_id",
        "coalesce(earlier_runs, 0) + 1 AS version",
        "route_price AS price",
        "started_at AS valid_from",
        "next_run.started_at AS valid_to",
        "trips_from_here - coalesce(next_run.trips_from_here, 0) AS trip_count",
    )


def age_band_cost(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Aggregate driver count, trip count, paid hours and driver cost by period and age band.

    Age is the trip's end year minus the driver's birth year. All trips with a known driver are included.
    """
    fleet = Fleet.open(spark, source)
    # A driver has one age and one rate per period, so pre-aggregating to that grain avoids a distinct count.
    per_driver = (
        fleet.trips.groupBy("driver_id", period_of("ended_at").alias("period_id"))
        .agg(F.count("*").alias("trips"), F.sum(driving_hours()).alias("hours"))
        .join(ledger.employees_keyed_by(fleet, "driver_id"), "driver_id")
    )
    age = period_year(F.col("period_id")) - F.year("born_at")
    return (
        per_driver.groupBy(*year_and_period(), age_band(age).alias("age_band"))
        .agg(
            F.count("*").alias("drivers"),
            F.sum("trips").alias("trip_count"),
            F.sum("hours").alias("paid_hours"),
            money_total(F.expr("sum(hours * hourly_rate)")).alias("driver_cost"),
        )
        .withColumn("cost_per_trip", F.expr("double(driver_cost) / trip_count"))
    )


def labour_cost_by_month(
    spark: SparkSession, source: FleetSource, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Aggregate paid driving hours, paid workshop hours and labour cost by employee and month.

    Work is attributed to the month in which it ends. Intended for payroll reconciliation: overlapping and duplicate
    work is paid in full, regardless of its truck, route or order.
    """
    fleet = Fleet.open(spark, source)
    month = F.trunc(F.col("ended_at").cast("date"), "month")
    zero_hours = F.lit(0)
    driver_hours = fleet.trips.select("driver_id", month, driving_hours(), zero_hours)
    mechanic_hours = fleet.order_tasks.select(
        "mechanic_id", month, zero_hours, workshop_hours(rates)
    )
    return (
        driver_hours.union(mechanic_hours)
        .toDF("employee_id", "month", "driving", "repairing")
        .groupBy("employee_id", "month")
        .agg(
            F.sum("driving").alias("driving_hours"),
            F.sum("repairing").alias("workshop_hours"),
        )
        .join(fleet.employees.select("employee_id", "hourly_rate"), "employee_id")
        .withColumn(
            "labour_cost",
            money_total(F.expr("(driving_hours + workshop_hours) * hourly_rate")),
        )
        .drop("hourly_rate")
    )
