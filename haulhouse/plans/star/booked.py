"""Booked fact tables, which follow the legacy business rules exactly, including undercounting and double counting.

- A period exists only if a trip starts in it, and closes at 00:00 on its last day. Trips and tasks ending
  outside these periods are dropped.
- Trucks without a brand, drivers outside ages 18-50 and tasks without materials are dropped.
- A task's labour is charged once for each of its materials.
- Within a trip fact row, only trips at the highest route price contribute revenue, and that price counts once.

`star_coverage` reports what these rules exclude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.age_bands import CLOSED_BANDS, age_band
from haulhouse.functions.costs import Rates, fuel_cost, labour_cost, task_days
from haulhouse.functions.durations import years_crossed
from haulhouse.functions.periods import (
    is_past_closing,
    period_end,
    period_of,
    period_start,
    year_and_period,
)
from haulhouse.operators.skew import splittable
from haulhouse.plans import ledger
from haulhouse.plans.star.tables import FACT_MAINTENANCE, FACT_TRIP
from haulhouse.sources.fleet import ORDER_TASKS, TRIPS, Fleet


def periods_with_trips(fleet: Fleet) -> DataFrame:
    """Return the periods in which at least one trip starts."""
    period_id = F.col("period_id")
    start_periods = fleet.trips.select(
        period_of("started_at").alias("period_id")
    ).distinct()
    bounds = period_start(period_id).alias("starts_on"), period_end(period_id).alias(
        "ends_on"
    )
    return start_periods.select(period_id, *year_and_period(), *bounds)


def filter_by_end_period(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep the `Fleet.dated` trips or tasks that end in one of `periods`, no later than 00:00 on its last day.

    Dynamic partition pruning applies if the input is partitioned by period and `periods` has a filter.
    """
    # Safe to broadcast: there are at most three periods per year.
    return df.filter(~is_past_closing("ended_at")).join(
        F.broadcast(periods), "period_id", "left_semi"
    )


def order_downtimes(fleet: Fleet, periods: DataFrame) -> DataFrame:
    """Compute downtime per order and period over all its tasks in that period, regardless of mechanic or workshop."""
    return ledger.compute_order_downtime(
        filter_by_end_period(fleet.dated(ORDER_TASKS), periods), fleet.work_orders
    )


def maintenance_fact(fleet: Fleet, periods: DataFrame, rates: Rates) -> DataFrame:
    """Aggregate downtime, cost and deviation per period, workshop, task and truck.

    The legacy rules join each execution to every material of its task. All executions in a fact row share a task,
    so multiplying the row's labour by the material count gives the same result without the join fan-out.
    """
    material_costs = (
        ledger.get_task_materials(fleet)
        .groupBy("task_id")
        .agg(
            F.expr("count(*) AS materials"),
            F.expr("coalesce(sum(quantity * material_price), 0) AS bill"),
        )
    )
    execution_totals = (
        ledger.get_workshop_tasks(
            filter_by_end_period(fleet.dated(ORDER_TASKS), periods), fleet
        )
        .join(ledger.employees_keyed_by(fleet, "mechanic_id"), "mechanic_id")
        .groupBy(FACT_MAINTENANCE.key)
        .agg(
            F.count("*").alias("executions"),
            F.sum(task_days()).alias("days"),
            F.sum(labour_cost(rates)).alias("labour"),
        )
    )
    measures = {
        "cost": F.expr("labour * materials + bill * executions"),
        "avg_deviation": F.expr("estimated_days - days DIV executions"),
    }
    facts = execution_totals.join(
        splittable(material_costs.join(fleet.repair_tasks, "task_id")), "task_id"
    ).withColumns(measures)
    # Every fact row has a downtime. A left join lets the optimiser eliminate the join for reports that don't select it.
    downtimes = ledger.compute_max_downtime(order_downtimes(fleet, periods))
    return join_truck_brand(
        facts.join(downtimes, ["truck_id", "period_id"], "left"), fleet
    )


def booked_trips(fleet: Fleet, periods: DataFrame) -> DataFrame:
    """Return trips ending in `periods` that have a known route and a known driver aged 18 to 50, with driver cost."""
    return (
        ledger.enrich_trips(filter_by_end_period(fleet.dated(TRIPS), periods), fleet)
        .withColumn(
            "age_band", age_band(years_crossed("born_at", "ended_at"), CLOSED_BANDS)
        )
        .filter("age_band IS NOT NULL")
    )


def trip_cells_by_price(fleet: Fleet, periods: DataFrame) -> DataFrame:
    """Aggregate trips by fact key and route price. `revenue` includes that price once, and is null without packages."""
    return (
        booked_trips(fleet, periods)
        .groupBy(*FACT_TRIP.key, "route_price")
        .agg(
            F.expr("sum(package_revenue) + route_price AS revenue"),
            F.sum("driver_cost").alias("driver_cost"),
            F.sum("fuel_used").alias("fuel_used"),
        )
    )


def trip_fact(fleet: Fleet, periods: DataFrame, rates: Rates) -> DataFrame:
    """Aggregate revenue, driver cost and fuel cost per period, truck, route and age band.

    Revenue and costs are combined in a single aggregation. Each fact row takes the revenue of its highest route
    price that has packages, or 0 if there is none.
    """
    facts = (
        trip_cells_by_price(fleet, periods)
        .groupBy(FACT_TRIP.key)
        .agg(
            F.expr(
                "coalesce(max_by(revenue, IF(revenue IS NULL, NULL, route_price)), 0) AS revenue"
            ),
            F.sum("driver_cost").alias("driver_cost"),
            fuel_cost(F.sum("fuel_used"), rates).alias("fuel_cost"),
        )
    )
    return join_truck_brand(facts, fleet)


def join_truck_brand(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Add `model_id` and `brand`, dropping the rows of trucks that lack either."""
    return ledger.with_model(df, fleet, "inner").filter("brand IS NOT NULL")
