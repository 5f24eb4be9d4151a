"""Reconcile each layer against its upstream layer to detect dropped or duplicated rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.age_bands import CLOSED_BANDS, age_band
from haulhouse.functions.durations import years_crossed
from haulhouse.functions.periods import is_past_closing, period_of
from haulhouse.functions.rows import all_not_null
from haulhouse.operators.constraints import REASON, flag_invalid_fields, flag_orphans
from haulhouse.operators.quarantine import QUARANTINE
from haulhouse.operators.skew import splittable
from haulhouse.plans import ledger
from haulhouse.plans.normalize import tables as t
from haulhouse.plans.normalize.job import NORMALIZED, normalize
from haulhouse.plans.normalize.loads import CITIES, TRIP_NATURAL_KEY, trim_padding
from haulhouse.plans.normalize.views import normalized_fleet
from haulhouse.plans.star.booked import periods_with_trips
from haulhouse.sources import master as m
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.schema import Field


def _ensure_normalized(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir,
    *load_names: str,
) -> tuple[Layer, DataFrame]:
    """Run any loads pending for this exact export, and return the normalized layer and the input the loads read."""
    fleet = Fleet.open(spark, source)
    layer = Layer(spark, warehouse_dir, NORMALIZED)
    options = layer.marks.get("options", {}) | {"strict": False}
    normalize(fleet, layer, load_names or None, resume=True, **options)
    return layer, (
        trim_padding(fleet.master) if options.get("ignore_padding") else fleet.master
    )


def load_rejections(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Count the rows quarantined during normalization by load and reason, with one example record for each.

    Loads already recorded as complete for this exact export are skipped.
    """
    layer, _ = _ensure_normalized(spark, source, warehouse_dir)
    grouped_rejections = layer.read(QUARANTINE).groupBy("load_name", "reason")
    return grouped_rejections.agg(
        F.count("*").alias("row_count"), F.min("record").alias("example")
    )


def reconcile_package_quantity(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Compare package quantities per plate and package type between the export and the normalized layer.

    `difference` is negative when package lines are dropped and positive when ambiguous lookups duplicate them.
    """
    layer, master = _ensure_normalized(spark, source, warehouse_dir, "trip_package")
    key = ["plate", "package_type"]
    package_lines = m.select_fields(master, m.PLATE, m.PACKAGE).filter(
        all_not_null(key)
    )
    source_df = package_lines.selectExpr(*key, "quantity AS exported")
    tables = normalized_fleet(layer)
    per_truck = tables.trip_packages.join(tables.trips, "trip_id").groupBy(
        "truck_id", "package_type"
    )
    loaded_df = (
        per_truck.agg(F.sum("quantity").alias("loaded"))
        .join(tables.trucks, "truck_id")
        .select(*key, "loaded")
    )
    return (
        source_df.unionByName(loaded_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.expr("coalesce(sum(exported), 0) AS source_quantity"),
            F.expr("coalesce(sum(loaded), 0) AS loaded_quantity"),
        )
        .withColumn("difference", F.expr("loaded_quantity - source_quantity"))
    )


def master_coverage(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Count export rows by load outcome: loaded, multiplied by a join, rejected, ignored, or dropped by a lookup.

    Returns one row per `kind` and first matching `outcome`. The counts sum to the export's row count, including
    duplicates. Only each row's trip or task execution is traced, not its package or material.
    """
    layer, master = _ensure_normalized(
        spark,
        source,
        warehouse_dir,
        "route",
        "driver",
        "mechanic",
        "task",
        "work_order",
    )
    employees = layer.read(t.EMPLOYEE).select("employee_id")
    orders = layer.read(t.WORK_ORDER).join(layer.read(t.TRUCK), "truck_id")

    def validate_and_count(
        kind: str, fields: Iterable[Field], columns: m.FieldGroup, *keys: str
    ) -> DataFrame:
        df = flag_invalid_fields(
            m.select_fields(master.filter(m.classify_row() == kind), columns), fields
        )
        return with_match_count(
            df.groupBy("plate", *keys, REASON).count(),
            layer.read(t.TRUCK),
            "trucks",
            "plate",
        )

    def with_match_count(
        df: DataFrame, parent_df: DataFrame, count_column: str, *keys: str
    ) -> DataFrame:
        return df.join(
            splittable(parent_df.groupBy(*keys).agg(F.count("*").alias(count_column))),
            list(keys),
            "left",
        )

    trips = flag_orphans(
        validate_and_count(
            "trip", t.TRIP.fields, TRIP_NATURAL_KEY, *CITIES, "driver_id"
        ),
        "driver_id",
        employees,
    )
    trips = with_match_count(trips, layer.read(t.ROUTE), "routes", *CITIES).selectExpr(
        "'trip' AS kind",
        f"""CASE WHEN trucks IS NULL THEN 'no_truck' WHEN routes IS NULL THEN 'no_route'
                 WHEN {REASON} IS NOT NULL THEN 'rejected' WHEN trucks > 1 OR routes > 1 THEN 'multiplied'
                 ELSE 'loaded' END AS outcome""",
        "count",
    )
    lookups = {
        "ordered_at": m.ORDER["ordered_at"],
        "name": m.TASK["name"],
        "employee_id": m.MECHANIC["employee_id"],
    }
    repairs = validate_and_count(
        "maintenance", t.ORDER_TASK.fields, m.PLATE | m.EXECUTION | lookups, *lookups
    )
    repairs = with_match_count(repairs, orders, "orders", "plate", "ordered_at")
    repairs = with_match_count(repairs, employees, "staff", "employee_id")
    repairs = with_match_count(repairs, layer.read(t.TASK), "tasks", "name").selectExpr(
        "'maintenance'",
        f"""CASE WHEN trucks IS NULL THEN 'no_truck' WHEN orders IS NULL THEN 'no_order'
                 WHEN tasks IS NULL THEN 'no_task' WHEN staff IS NULL THEN 'no_mechanic'
                 WHEN {REASON} IS NOT NULL THEN 'rejected' WHEN orders > 1 OR tasks > 1 THEN 'multiplied'
                 ELSE 'loaded' END""",
        "count",
    )
    ignored_df = master.filter(m.classify_row() == "other").selectExpr(
        "'other'", "'ignored'", "1L"
    )
    return (
        trips.union(repairs)
        .union(ignored_df)
        .groupBy("kind", "outcome")
        .agg(F.sum("count").alias("row_count"))
    )


def star_coverage(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Count trips and order tasks by outcome: included in the booked facts, or the first reason for exclusion.

    Returns one row per source table and `outcome`. Each table's counts sum to its total row count.
    """
    fleet = Fleet.open(spark, source)
    # Safe to broadcast: there are at most three periods per year.
    periods = F.broadcast(
        periods_with_trips(fleet).selectExpr("period_id", "true AS has_period")
    )
    outcomes = _trip_outcomes(fleet, periods).union(_task_outcomes(fleet, periods))
    return outcomes.groupBy("source_table", "outcome").agg(
        F.count("*").alias("row_count")
    )


def _with_match_flag(
    df: DataFrame, flag_column: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Add `flag_column`: true if `key` has a match in `parent_df`, otherwise null. Parent keys must be unique."""
    return df.join(parent_df.select(key, F.lit(True).alias(flag_column)), key, "left")


def _branded_trucks(fleet: Fleet) -> DataFrame:
    return fleet.trucks.join(
        fleet.truck_models.filter("brand IS NOT NULL"), "model_id", "left_semi"
    )


def _dated(df: DataFrame, periods: DataFrame) -> DataFrame:
    with_period_df = df.withColumns(
        {
            "period_id": period_of("ended_at"),
            "past_closing": is_past_closing("ended_at"),
        }
    )
    return with_period_df.join(periods, "period_id", "left")


def _trip_outcomes(fleet: Fleet, periods: DataFrame) -> DataFrame:
    trips = _dated(fleet.trips, periods).join(
        ledger.employees_keyed_by(fleet, "driver_id"), "driver_id", "left"
    )
    trips = _with_match_flag(trips, "has_truck", _branded_trucks(fleet), "truck_id")
    trips = _with_match_flag(trips, "has_route", fleet.routes, "route_id")
    outcome_expr = """CASE
        WHEN has_truck IS NULL THEN 'no_truck'
        WHEN born_at IS NULL THEN 'no_employee'
        WHEN has_route IS NULL THEN 'no_dimension'
        WHEN has_period IS NULL THEN 'no_period'
        WHEN past_closing THEN 'last_day'
        WHEN age_band IS NULL THEN 'no_age_band'
        ELSE 'counted' END AS outcome"""
    trips_with_age_band = trips.withColumn(
        "age_band", age_band(years_crossed("born_at", "ended_at"), CLOSED_BANDS)
    )
    return trips_with_age_band.selectExpr("'trips' AS source_table", outcome_expr)


def _task_outcomes(fleet: Fleet, periods: DataFrame) -> DataFrame:
    orders = _with_match_flag(
        fleet.work_orders, "has_truck", _branded_trucks(fleet), "truck_id"
    )
    orders = _with_match_flag(orders, "has_workshop", fleet.workshops, "workshop_id")
    tasks_with_materials = ledger.get_task_materials(fleet).select("task_id").distinct()
    tasks = _dated(fleet.order_tasks, periods).join(orders, "order_id", "left")
    tasks = _with_match_flag(tasks, "has_task", fleet.repair_tasks, "task_id")
    tasks = _with_match_flag(
        tasks,
        "has_mechanic",
        ledger.employees_keyed_by(fleet, "mechanic_id"),
        "mechanic_id",
    )
    tasks = _with_match_flag(
        tasks, "has_material", splittable(tasks_with_materials), "task_id"
    )
    outcome_expr = """CASE
        WHEN ordered_at IS NULL THEN 'no_order'
        WHEN has_truck IS NULL THEN 'no_truck'
        WHEN has_mechanic IS NULL THEN 'no_employee'
        WHEN has_workshop IS NULL OR has_task IS NULL THEN 'no_dimension'
        WHEN has_period IS NULL THEN 'no_period'
        WHEN past_closing THEN 'last_day'
        WHEN has_material IS NULL THEN 'no_material'
        ELSE 'counted' END AS outcome"""
    return tasks.selectExpr("'order_tasks' AS source_table", outcome_expr)
