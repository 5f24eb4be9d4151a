"""Trips and repair tasks enriched with revenue and costs, for aggregation in corrected facts and analyses.

Trucks are deliberately not joined here. One truck may account for a third of all rows, so callers aggregate by
`truck_id` first and then join trucks to the result. For the same reason, each DataFrame's last join uses a key that no
caller groups by, which lets Spark apply skew join optimisation to any of the joins.

Each DataFrame first joins trips to packages, or tasks to orders, so co-bucketed tables are joined before any other join
shuffles them. Other parent tables are matched with inner joins on their unique ids, because Spark would push a
semi-join down ahead of the bucketed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.age_bands import age_band
from haulhouse.functions.costs import Rates, driver_cost, labour_cost, task_days
from haulhouse.functions.durations import days_crossed, years_crossed
from haulhouse.operators.skew import splittable
from haulhouse.sources.fleet import ORDER_TASKS, TRIPS, Fleet


def employees_keyed_by(fleet: Fleet, id_column: str) -> DataFrame:
    """Return employees with `employee_id` aliased to the join key used by trips or order tasks."""
    return fleet.employees.selectExpr(
        f"employee_id AS {id_column}", "born_at", "hourly_rate"
    )


def with_model(df: DataFrame, fleet: Fleet, how: str) -> DataFrame:
    """Add `model_id` and `brand`, dropping rows with an unknown truck. A "left" join keeps unknown models."""
    return (
        df.join(fleet.trucks.select("truck_id", "model_id"), "truck_id")
        .join(fleet.truck_models.select("model_id", "brand"), "model_id", how)
        .selectExpr(*df.columns, "model_id", "brand")
    )


def with_package_revenue(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Add `package_revenue` (null for trips without packages) and `revenue`, which includes the route price."""
    revenue_by_trip = fleet.trip_packages.groupBy("trip_id").agg(
        F.expr("sum(quantity * unit_price) AS package_revenue")
    )
    revenue = F.expr("route_price + coalesce(package_revenue, 0)")
    return trips.join(revenue_by_trip, "trip_id", "left").withColumn("revenue", revenue)


def enrich_trips(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Keep trips with a known route and driver, and add revenue, `driver_cost` and the driver's `born_at`."""
    trips_with_route = with_package_revenue(trips, fleet).join(
        fleet.routes.select("route_id"), "route_id"
    )
    return trips_with_route.join(
        employees_keyed_by(fleet, "driver_id"), "driver_id"
    ).withColumn("driver_cost", driver_cost())


def get_priced_trips(fleet: Fleet) -> DataFrame:
    """Return all enriched trips with their `period_id` and `age_band`."""
    driver_age_band = age_band(years_crossed("born_at", "ended_at"))
    return enrich_trips(fleet.dated(TRIPS), fleet).withColumn(
        "age_band", driver_age_band
    )


def enrich_order_tasks(tasks: DataFrame, fleet: Fleet) -> DataFrame:
    """Keep order tasks with a known task and mechanic, and add `deviation` (estimated minus actual days)."""
    return (
        tasks.join(fleet.repair_tasks.select("task_id", "estimated_days"), "task_id")
        .join(employees_keyed_by(fleet, "mechanic_id"), "mechanic_id")
        .withColumn("deviation", F.col("estimated_days").cast("bigint") - task_days())
    )


def get_workshop_tasks(tasks: DataFrame, fleet: Fleet) -> DataFrame:
    """Return tasks whose order has a known workshop, with the order's `truck_id` and `workshop_id`."""
    tasks_with_order = tasks.join(
        fleet.work_orders.select("order_id", "truck_id", "workshop_id"), "order_id"
    )
    return tasks_with_order.join(fleet.workshops.select("workshop_id"), "workshop_id")


def get_workshop_orders(fleet: Fleet) -> DataFrame:
    """Return work orders with a known workshop."""
    matched_orders = fleet.work_orders.join(fleet.workshops, "workshop_id", "left_semi")
    return matched_orders.select("order_id", "truck_id", "workshop_id")


def get_executions_with_model(fleet: Fleet) -> DataFrame:
    """Return enriched workshop tasks with the truck's `model_id`, for callers that don't aggregate by truck."""
    workshop_tasks = get_workshop_tasks(fleet.dated(ORDER_TASKS), fleet)
    return enrich_order_tasks(
        workshop_tasks.join(fleet.trucks.select("truck_id", "model_id"), "truck_id"),
        fleet,
    )


def get_task_materials(fleet: Fleet) -> DataFrame:
    """Return the `task_materials` rows with a non-null `material_id`."""
    return fleet.task_materials.filter("material_id IS NOT NULL")


def get_material_requirements(fleet: Fleet) -> DataFrame:
    """Return the materials used per task execution. Null quantities default to 1 and null prices to 0."""
    return get_task_materials(fleet).selectExpr(
        "task_id",
        "material_id",
        "coalesce(quantity, 1) AS quantity",
        "coalesce(material_price, 0) AS price",
    )


def get_priced_executions(fleet: Fleet, rates: Rates) -> DataFrame:
    """Return enriched workshop tasks with their `labour_cost` and `material_cost`."""
    material_costs = (
        get_material_requirements(fleet)
        .groupBy("task_id")
        .agg(F.expr("sum(quantity * price) AS bill"))
    )
    cost_columns = {
        "labour_cost": labour_cost(rates),
        "material_cost": F.expr("coalesce(bill, 0)"),
    }
    tasks_with_cost = get_workshop_tasks(fleet.dated(ORDER_TASKS), fleet).join(
        splittable(material_costs), "task_id", "left"
    )
    return enrich_order_tasks(splittable(tasks_with_cost), fleet).withColumns(
        cost_columns
    )


def compute_order_downtime(tasks: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the days from the first task start to the last task end per order and period, including gaps."""
    downtime_days = days_crossed(F.min("started_at"), F.max("ended_at")).alias(
        "downtime_days"
    )
    order_downtimes = tasks.groupBy("order_id", "period_id").agg(downtime_days)
    return order_downtimes.join(orders.select("order_id", "truck_id"), "order_id")


def compute_max_downtime(order_downtimes: DataFrame) -> DataFrame:
    """Compute the maximum order downtime per truck and period."""
    return order_downtimes.groupBy("truck_id", "period_id").agg(
        F.max("downtime_days").alias("downtime_days")
    )
