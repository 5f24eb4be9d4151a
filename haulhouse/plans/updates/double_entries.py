"""Deduplicate trips, work orders and task executions that were entered under multiple ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.operators.skew import splittable
from haulhouse.sources.fleet import (
    ORDER_TASKS,
    TRIP_PACKAGES,
    TRIPS,
    WORK_ORDERS,
    Fleet,
    FleetSource,
)
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.schema import Field, Table, table
from haulhouse.sources.scratch import materialize, release

SINGLE_ENTRIES = "single_entries"

CORRECTIONS = table(
    "entry_corrections",
    Field("table_name", "string"),
    Field("row_id", "bigint"),
    Field("action", "string"),
    Field("kept_id", "bigint"),
    key_width=2,
)


def remove_double_entries(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Write the deduplicated trip, package, order and task tables, and return a log of removed or moved rows.

    Rows are duplicates if all columns except the id match (null-safe), and the lowest id is kept. Packages and tasks of
    a removed row are reassigned to the surviving row, which can create further duplicate tasks. Identical package lines
    are additive, so all are kept. `kept_id` is the surviving row for a removal, or the new parent for a move. The
    inputs are not modified.
    """
    fleet = Fleet.open(spark, source)
    layer = Layer(spark, warehouse_dir, SINGLE_ENTRIES)
    dfs = {parent: fleet.read(parent) for parent in (TRIPS, WORK_ORDERS)}
    duplicates = {parent: _find_duplicates(dfs[parent], parent) for parent in dfs}
    for child, parent in ((TRIP_PACKAGES, TRIPS), (ORDER_TASKS, WORK_ORDERS)):
        child_df = fleet.read(child).join(duplicates[parent], parent.id_column, "left")
        dfs[child] = child_df.withColumn(
            parent.id_column, F.coalesce("kept_id", parent.id_column)
        )
    duplicates[ORDER_TASKS] = _find_duplicates(dfs[ORDER_TASKS], ORDER_TASKS)
    for table_def, duplicates_df in duplicates.items():
        dfs[table_def] = dfs[table_def].join(
            duplicates_df, table_def.id_column, "left_anti"
        )
    removals = [
        _to_corrections(df, table_def, "removed")
        for table_def, df in duplicates.items()
    ]
    moves = [
        _to_corrections(dfs[child].dropna(subset="kept_id"), child, "moved")
        for child in (TRIP_PACKAGES, ORDER_TASKS)
    ]
    dfs[CORRECTIONS] = reduce(DataFrame.union, removals + moves)
    layer.publish(
        [
            layer.stage(table_def, table_def.conform(dfs[table_def]))
            for table_def in dfs
        ],
        layer.parts(),
    )
    release(*duplicates.values())
    return layer.read(CORRECTIONS)


def get_deduplicated_fleet(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir
) -> Fleet:
    """Return the source tables with the four deduplicated tables substituted, for use by downstream jobs."""
    layer = Layer(spark, warehouse_dir, SINGLE_ENTRIES)
    if not layer.version:
        raise FileNotFoundError(f"No cleaned tables are stored in {layer.folder.path}")
    cleaned = {
        table_def.name: layer.read(table_def)
        for table_def in (TRIPS, TRIP_PACKAGES, WORK_ORDERS, ORDER_TASKS)
    }
    return Fleet.open(spark, source).replacing(**cleaned)


def _find_duplicates(df: DataFrame, table_def: Table) -> DataFrame:
    """Return the id of each row that duplicates one with a lower id, with the group's lowest id as `kept_id`."""
    id_column = table_def.id_column
    content_df = df.select(id_column, F.struct(*table_def.columns[1:]).alias("content"))
    groups_df = content_df.groupBy("content").agg(
        F.min(id_column).alias("kept_id"), F.count("*").alias("times")
    )
    matched_df = content_df.join(splittable(groups_df.filter("times > 1")), "content")
    return materialize(
        matched_df.filter(F.col(id_column) > F.col("kept_id")).select(
            id_column, "kept_id"
        ),
        "doubles",
    )


def _to_corrections(df: DataFrame, table_def: Table, action: str) -> DataFrame:
    return df.select(
        F.lit(table_def.name), table_def.id_column, F.lit(action), "kept_id"
    ).toDF(*CORRECTIONS.columns)
