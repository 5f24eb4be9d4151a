"""Upsert employees and trucks from the export into the operational tables, keeping the latest version per key.

The first upsert copies the source table, which is never modified. Later upserts update that copy and rewrite only the
buckets that contain changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.operators.constraints import accepted
from haulhouse.operators.keyed_table import KeyedTable
from haulhouse.operators.merging import StagedChange
from haulhouse.operators.numbering import highest_id, with_unique_ids
from haulhouse.operators.quarantine import QUARANTINE, stage_rejected
from haulhouse.operators.versions import (
    ACTION,
    DATED_AT,
    distinct_versions,
    latest_versions,
)
from haulhouse.plans.updates.sightings import (
    extract_observations,
    extract_staff_observations,
)
from haulhouse.sources import master as m
from haulhouse.sources.fleet import EMPLOYEES, TRUCKS, Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.schema import TIME, Field, Table
from haulhouse.sources.scratch import materialize, release


def upsert_employees(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Upsert drivers and mechanics by employee ID, ordering versions by trip or work order time. No rows are deleted.

    Returns the full table with each row's `action`: 'inserted', 'updated' or 'unchanged'. Versions that are incomplete
    or have no timestamp are quarantined, so an older complete version takes precedence.
    """
    fleet = Fleet.open(spark, source)
    versions = _materialize_latest_versions(
        distinct_versions(extract_staff_observations(fleet.master)),
        EMPLOYEES,
        "employee_id",
    )
    employees = _get_or_create_target(
        fleet,
        Layer(spark, warehouse_dir, "upserted_employees"),
        EMPLOYEES,
        "employee_id",
    )
    return _publish(employees, employees.upsert(accepted(versions)), versions)


def upsert_trucks(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    reserved_ids: int = 0,
) -> DataFrame:
    """Upsert trucks by plate, preserving existing IDs and assigning new IDs above the current maximum.

    If trips or orders still reference deleted trucks with higher IDs, pass the highest such ID as `reserved_ids`.
    """
    fleet = Fleet.open(spark, source)
    models = fleet.truck_models.groupBy(*m.MODEL).agg(
        F.min("model_id").alias("model_id")
    )
    observations = distinct_versions(
        extract_observations(fleet.master, m.TRUCK, m.MODEL)
    ).join(models, list(m.MODEL), "left")
    versions = _materialize_latest_versions(
        observations.drop(*m.MODEL), TRUCKS, "plate"
    )
    trucks = _get_or_create_target(
        fleet, Layer(spark, warehouse_dir, "upserted_trucks"), TRUCKS, "plate"
    )
    max_id = max(reserved_ids, highest_id(trucks.read(), "truck_id"))

    def assign_truck_ids(df: DataFrame) -> DataFrame:
        return with_unique_ids(df, "new_id", above=max_id).withColumn(
            "truck_id", F.coalesce("truck_id", "new_id")
        )

    merged_df = _publish(
        trucks, trucks.upsert(accepted(versions), assign_truck_ids), versions
    )
    old_id_expr = f"IF({ACTION} = 'inserted', NULL, truck_id) AS old_truck_id"
    return merged_df.selectExpr("truck_id", old_id_expr, *m.TRUCK, "model_id", ACTION)


def _materialize_latest_versions(
    versions: DataFrame, table: Table, key: str
) -> DataFrame:
    return materialize(
        latest_versions(versions, [key], [*table.fields, Field(DATED_AT, TIME)]),
        "versions",
    )


def _get_or_create_target(
    fleet: Fleet, layer: Layer, table: Table, key: str
) -> KeyedTable:
    target = KeyedTable(layer, table, [key])
    if not layer.version:
        layer.publish(*target.load(fleet.read(table)))
    return target


def _publish(
    target: KeyedTable, change: StagedChange, versions: DataFrame
) -> DataFrame:
    """Publish changed buckets and rejected versions in one commit, and return all rows with their action."""
    layer = target.layer
    quarantine_parts = stage_rejected(layer, target.table.name, versions)
    layer.publish(change.add + quarantine_parts, change.drop + layer.parts(QUARANTINE))
    release(versions)
    return target.read_with_actions()
