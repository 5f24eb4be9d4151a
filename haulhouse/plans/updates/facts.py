"""Incrementally update the trip and maintenance facts, rewriting only the affected period partitions.

Every update gives the same result as a full rebuild. Rows that arrive before their order, truck, driver or packages are
reprocessed when those arrive. A rate change, or any input change other than appending new ids, triggers a full rebuild.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import MONEY_TOTAL_TYPE, STANDARD_RATES, Rates
from haulhouse.functions.periods import with_year_and_period
from haulhouse.operators.merging import MergedTable, make_aggregator
from haulhouse.plans import ledger
from haulhouse.plans.star import corrected
from haulhouse.plans.star.tables import FACT_MAINTENANCE_CORRECTED
from haulhouse.plans.updates.growth import InputChanges
from haulhouse.sources import fleet as t
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.layer import Layer, TablePart, WarehouseDir
from haulhouse.sources.schema import Field, Table, table

MAINTENANCE_PERIODS = "maintenance_periods"

TRIP_TOTALS = table(
    "trip_totals",
    Field("period_id", "bigint"),
    Field("truck_id", "bigint"),
    Field("route_id", "bigint"),
    Field("trip_count", "bigint"),
    Field("revenue", MONEY_TOTAL_TYPE),
    Field("driver_cost", MONEY_TOTAL_TYPE),
    Field("fuel_cost", MONEY_TOTAL_TYPE),
    key_width=3,
)


def merge_trip_batch(
    fleet: Fleet, layer: Layer, last_trip_id: int, rates: Rates = STANDARD_RATES
) -> None:
    """Aggregate trips above the high-water mark, up to `last_trip_id`, and upsert them into the stored fact.

    Ids increase in insertion order, so a late-arriving trip has a new id and an old period. The high-water mark is
    published atomically with the fact rows, which makes replaying a batch idempotent.
    """
    if "last_trip_id" in layer.marks and last_trip_id <= layer.marks["last_trip_id"]:
        return
    batch = _filter_trips(
        fleet, ~_is_merged(layer) & (F.col("trip_id") <= last_trip_id)
    )
    fact = MergedTable(
        layer, TRIP_TOTALS, F.col("period_id"), make_aggregator(TRIP_TOTALS)
    )
    layer.publish(*fact.upsert(_trip_cells(batch, rates)), last_trip_id=last_trip_id)


def merge_trip_fact(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    rates: Rates = STANDARD_RATES,
    batches: int = 3,
) -> DataFrame:
    """Merge all unprocessed trips into the stored fact and return its corrected totals per period, truck and route.

    The backlog is split into `batches` of roughly equal size, so a restart repeats at most one batch.
    """
    fleet = Fleet.open(spark, source)
    layer = Layer(spark, warehouse_dir, TRIP_TOTALS.name)
    changes = InputChanges(
        fleet,
        layer,
        (t.TRIPS, t.TRIP_PACKAGES, t.TRUCKS, t.ROUTES, t.EMPLOYEES),
        str(rates),
    )
    _recompute_merged_trips(fleet, layer, changes, rates)
    quantiles = F.percentile_approx(
        "trip_id", [batch / batches for batch in range(1, batches + 1)], 100 * batches
    )
    boundaries, max_trip_id = (
        fleet.trips.filter(~_is_merged(layer)).agg(quantiles, F.max("trip_id")).first()
    )
    if boundaries:
        for upper_bound in [*boundaries[:-1], max_trip_id]:
            merge_trip_batch(fleet, layer, min(upper_bound, max_trip_id), rates)
    return with_year_and_period(layer.read(TRIP_TOTALS))


def _is_merged(layer: Layer) -> Column:
    return (
        F.col("trip_id") <= layer.marks["last_trip_id"]
        if "last_trip_id" in layer.marks
        else F.lit(False)
    )


def _filter_trips(fleet: Fleet, id_filter: Column) -> Fleet:
    return fleet.replacing(
        trips=fleet.trips.filter(id_filter),
        trip_packages=fleet.trip_packages.filter(id_filter),
    )


def _trip_cells(fleet: Fleet, rates: Rates) -> DataFrame:
    totals_df = corrected.trip_totals(fleet, TRIP_TOTALS.key, rates).join(
        fleet.trucks.select("truck_id"), "truck_id"
    )
    return TRIP_TOTALS.conform(totals_df)


def _recompute_merged_trips(
    fleet: Fleet, layer: Layer, changes: InputChanges, rates: Rates
) -> None:
    """Recompute the periods in which input changes affect previously merged trips."""
    trips = fleet.trips
    stale_parts = layer.parts(TRIP_TOTALS)
    affected = "last_trip_id" in layer.marks

    def aggregate_merged_trips(trips_df: DataFrame) -> DataFrame:
        return _trip_cells(
            _filter_trips(fleet.replacing(trips=trips_df), _is_merged(layer)), rates
        )

    if changes.only_appended:
        changed_df = changes.with_new_parent(t.TRIPS)
        if changes.has_grown(t.TRIP_PACKAGES):
            changed_df = changed_df.unionByName(
                trips.join(changes.new_rows(t.TRIP_PACKAGES), "trip_id", "left_semi")
            )
        affected = _collect_period_ids(aggregate_merged_trips(changed_df))
        trips = _filter_by_end_period(fleet, t.TRIPS, affected)
        stale_parts = _get_period_parts(layer, TRIP_TOTALS, affected)
    staged_parts = (
        layer.stage_by(TRIP_TOTALS, aggregate_merged_trips(trips), F.col("period_id"))
        if affected
        else []
    )
    layer.publish(staged_parts, stale_parts, **changes.marks)


def store_maintenance_periods(
    fleet: Fleet, layer: Layer, rates: Rates = STANDARD_RATES, **marks: Any
) -> None:
    """Run a full load of the corrected maintenance fact as the baseline for incremental refreshes."""
    layer.publish(
        _stage_periods(fleet, layer, rates),
        layer.parts(FACT_MAINTENANCE_CORRECTED),
        **marks,
    )


def refresh_affected_periods(
    fleet: Fleet,
    layer: Layer,
    new_tasks: DataFrame,
    rates: Rates = STANDARD_RATES,
    **marks: Any,
) -> DataFrame:
    """Rebuild the periods affected by `new_tasks` and return a summary of every stored period.

    Downtime spans all of an order's tasks and is non-additive, so each affected period is recomputed from
    `fleet.order_tasks`, which must include the new tasks. Fact files for other periods are left unchanged, and
    if the tasks are partitioned by period, the other task partitions are pruned.
    """
    affected_periods = _collect_period_ids(
        ledger.get_executions_with_model(fleet.replacing(order_tasks=new_tasks))
    )
    affected_fleet = fleet.replacing(
        order_tasks=_filter_by_end_period(fleet, t.ORDER_TASKS, affected_periods)
    )
    stale_parts = _get_period_parts(layer, FACT_MAINTENANCE_CORRECTED, affected_periods)
    layer.publish(
        _stage_periods(affected_fleet, layer, rates) if affected_periods else [],
        stale_parts,
        **marks,
    )
    return _summarise_periods(layer, F.col("period_id").isin(affected_periods))


def refresh_maintenance_fact(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    rates: Rates = STANDARD_RATES,
) -> DataFrame:
    """Refresh the periods affected by input changes since the last run and return a summary of every period."""
    fleet = Fleet.open(spark, source)
    layer = Layer(spark, warehouse_dir, MAINTENANCE_PERIODS)
    lookup_tables = t.TRUCK_MODELS, t.WORKSHOPS, t.REPAIR_TASKS, t.TASK_MATERIALS
    changes = InputChanges(
        fleet,
        layer,
        (t.ORDER_TASKS, t.WORK_ORDERS, t.TRUCKS, t.EMPLOYEES, *lookup_tables),
        str(rates),
    )
    if not changes.only_appended:
        store_maintenance_periods(fleet, layer, rates, **changes.marks)
        return _summarise_periods(layer, F.lit(True))
    return refresh_affected_periods(
        fleet, layer, _tasks_affected_by(changes, fleet), rates, **changes.marks
    )


def _tasks_affected_by(changes: InputChanges, fleet: Fleet) -> DataFrame:
    """Return order tasks that are new or depend on a new order, truck, model, workshop, task, material or mechanic."""
    tasks = changes.new_rows(t.ORDER_TASKS).union(
        changes.with_new_parent(t.ORDER_TASKS)
    )
    orders = changes.with_new_parent(t.WORK_ORDERS)
    if changes.has_grown(t.TRUCK_MODELS):
        orders = orders.unionByName(
            fleet.work_orders.join(
                changes.with_new_parent(t.TRUCKS), "truck_id", "left_semi"
            )
        )
    # Tasks of new orders are already included. Only existing orders and new materials require a full scan of the tasks.
    changes_by_key = {
        "order_id": orders.filter(~changes.is_new(t.WORK_ORDERS)),
        "task_id": changes.new_rows(t.TASK_MATERIALS),
    }
    for join_key, changed_df in changes_by_key.items():
        if not changed_df.isEmpty():
            tasks = tasks.unionByName(
                fleet.order_tasks.join(changed_df, join_key, "left_semi")
            )
    return tasks


def _filter_by_end_period(
    fleet: Fleet, table_def: Table, period_ids: list[int]
) -> DataFrame:
    return (
        fleet.dated(table_def)
        .filter(F.col("period_id").isin(period_ids))
        .drop("period_id")
    )


def _collect_period_ids(df: DataFrame) -> list[int]:
    return [period_id for (period_id,) in df.select("period_id").distinct().collect()]


def _get_period_parts(
    layer: Layer, fact: Table, period_ids: list[int]
) -> list[TablePart]:
    return [part for part in layer.parts(fact) if int(part.name) in period_ids]


def _stage_periods(fleet: Fleet, layer: Layer, rates: Rates) -> list[TablePart]:
    fact_df = FACT_MAINTENANCE_CORRECTED.conform(
        corrected.maintenance_fact(fleet, rates)
    )
    return layer.stage_by(FACT_MAINTENANCE_CORRECTED, fact_df, F.col("period_id"))


def _summarise_periods(layer: Layer, is_rebuilt: Column) -> DataFrame:
    return with_year_and_period(
        layer.read(FACT_MAINTENANCE_CORRECTED)
        .groupBy("period_id")
        .agg(
            F.count("*").alias("cells"),
            F.sum("execution_count").alias("execution_count"),
            F.max("downtime_days").alias("max_downtime_days"),
        )
        .withColumn("rebuilt", is_rebuilt)
    )
