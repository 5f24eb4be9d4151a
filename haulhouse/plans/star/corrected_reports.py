"""Corrected reports. They use the same rules as the corrected facts, but aggregate directly to their own grain.

A trip is included if its truck, route and driver exist, and an order task if its order, truck, workshop, catalogue entry
and mechanic exist. Both are assigned to the period in which they end. Rankings break ties by lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import STANDARD_RATES, Rates, money_sums, money_total
from haulhouse.functions.periods import period_year, year_and_period
from haulhouse.operators.ranking import pivot_top_n
from haulhouse.plans import ledger
from haulhouse.plans.star.corrected import (
    account_totals,
    maintenance_totals,
    truck_downtimes,
)
from haulhouse.plans.star.reports import TOP_MATERIALS, TOP_TASKS
from haulhouse.sources.fleet import Fleet, FleetSource


def _select_dimension_name(
    dimension: DataFrame, id_column: str, alias: str
) -> DataFrame:
    """Select a dimension's id column and its `name` column renamed to `alias`."""
    return dimension.selectExpr(id_column, f"name AS {alias}")


def _top_tasks_per_model(frequencies: DataFrame, models: DataFrame) -> DataFrame:
    """Pivot each model's top tasks by `frequency` into columns and add the model name."""
    top_tasks = pivot_top_n(
        frequencies, "model_id", "task_id", "frequency", TOP_TASKS, "task"
    )
    return _select_dimension_name(models, "model_id", "model").join(
        top_tasks, "model_id"
    )


def _top_materials_per_workshop(totals: DataFrame, workshops: DataFrame) -> DataFrame:
    """Pivot each workshop's top materials by `total_quantity` into columns and add the workshop name."""
    top_materials = pivot_top_n(
        totals,
        "workshop_id",
        "material_id",
        "total_quantity",
        TOP_MATERIALS,
        "material",
    )
    return _select_dimension_name(workshops, "workshop_id", "workshop").join(
        top_materials, "workshop_id"
    )


def _material_totals(executions: DataFrame, requirements: DataFrame) -> DataFrame:
    """Sum the required quantity per workshop and material, pre-aggregating `executions` before the join."""
    return (
        executions.groupBy("workshop_id", "task_id")
        .agg(F.count("*").alias("uses"))
        .join(requirements, "task_id")
        .groupBy("workshop_id", "material_id")
        .agg(F.expr("sum(uses * quantity) AS total_quantity"))
    )


def report_max_downtime_corrected(
    spark: SparkSession, source: FleetSource
) -> DataFrame:
    """Report the maximum downtime per plate, year and period.

    An order's downtime in a period runs from the earliest start to the latest end of its tasks ending in that period.
    """
    fleet = Fleet.open(spark, source)
    return (
        truck_downtimes(fleet)
        .join(fleet.trucks, "truck_id")
        .groupBy("plate", *year_and_period())
        .agg(F.max("downtime_days").alias("max_downtime_days"))
    )


def report_maintenance_cost_corrected(
    spark: SparkSession, source: FleetSource, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Report corrected maintenance cost per plate, year, period and workshop, split into labour and materials.

    Labour is charged once per execution. An unknown material quantity defaults to one unit.
    """
    fleet = Fleet.open(spark, source)
    return (
        maintenance_totals(fleet, ["truck_id", "period_id", "workshop_id"], rates)
        .join(fleet.trucks, "truck_id")
        .join(
            _select_dimension_name(fleet.workshops, "workshop_id", "workshop"),
            "workshop_id",
        )
        .groupBy("plate", *year_and_period(), "workshop")
        .agg(*money_sums("labour_cost", "material_cost", "cost"))
    )


def report_task_deviation_corrected(
    spark: SparkSession, source: FleetSource
) -> DataFrame:
    """Report estimated minus actual days per workshop and task, averaged over executions.

    Positive means faster than estimated. Workshops and tasks are grouped by name rather than id.
    """
    fleet = Fleet.open(spark, source)
    avg_deviation = F.expr("CAST(sum(deviation) AS decimal(38,0)) / count(*)").cast(
        "decimal(16,6)"
    )
    return (
        ledger.get_executions_with_model(fleet)
        .join(
            _select_dimension_name(fleet.workshops, "workshop_id", "workshop"),
            "workshop_id",
        )
        .join(_select_dimension_name(fleet.repair_tasks, "task_id", "task"), "task_id")
        .groupBy("workshop", "task")
        .agg(
            F.count("*").alias("execution_count"), avg_deviation.alias("avg_deviation")
        )
    )


def report_top_tasks_corrected(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Report the top five tasks per truck model by execution count, pivoted into columns."""
    fleet = Fleet.open(spark, source)
    by_model_and_task = ledger.get_executions_with_model(fleet).groupBy(
        "model_id", "task_id"
    )
    return _top_tasks_per_model(
        by_model_and_task.agg(F.count("*").alias("frequency")), fleet.truck_models
    )


def report_top_materials_corrected(
    spark: SparkSession, source: FleetSource
) -> DataFrame:
    """Report the top ten materials per workshop by quantity across all executions, pivoted into columns."""
    fleet = Fleet.open(spark, source)
    totals = _material_totals(
        ledger.get_executions_with_model(fleet), ledger.get_material_requirements(fleet)
    )
    return _top_materials_per_workshop(totals, fleet.workshops)


def report_truck_profit_corrected(
    spark: SparkSession, source: FleetSource, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Report corrected profit per plate: revenue minus driver, fuel and maintenance costs, each counted once.

    Trucks with only trips or only maintenance are included, with missing amounts set to 0.
    """
    fleet = Fleet.open(spark, source)
    return (
        account_totals(fleet, ["truck_id"], rates)
        .join(fleet.trucks, "truck_id")
        .groupBy("plate")
        .agg(*money_sums("revenue", "driver_cost", "fuel_cost", "maintenance_cost"))
        .withColumn(
            "profit",
            money_total(F.expr("revenue - driver_cost - fuel_cost - maintenance_cost")),
        )
    )


def fleet_rollup(
    spark: SparkSession, source: FleetSource, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Report yearly revenue, cost and profit by model, with subtotals per brand and for the whole fleet.

    `level` is 'model', 'brand' or 'fleet', which distinguishes subtotal rows from groups with a null brand or
    model. Within a year, every level sums to the same totals.
    """
    fleet = Fleet.open(spark, source)
    amount_columns = ("revenue", "trip_cost", "maintenance_cost")
    # A truck has one model and one brand, so pre-aggregating by truck and year avoids a distinct count at every level.
    per_truck = (
        account_totals(
            fleet, ["truck_id", period_year(F.col("period_id")).alias("year")], rates
        )
        .withColumn("trip_cost", F.expr("driver_cost + fuel_cost"))
        .groupBy("truck_id", "year")
        .agg(*money_sums(*amount_columns))
    )
    level = (
        F.when(F.grouping("brand") == 1, "fleet")
        .when(F.grouping("model_id") == 1, "brand")
        .otherwise("model")
    )
    grouping_sets = [("year", "brand", "model_id"), ("year", "brand"), ("year",)]
    return (
        ledger.with_model(per_truck, fleet, "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            F.count("*").alias("trucks"),
            *money_sums(*amount_columns),
        )
        .select("year", "level", "brand", "model_id", "trucks", *amount_columns)
        .withColumn(
            "profit", money_total(F.expr("revenue - trip_cost - maintenance_cost"))
        )
    )
