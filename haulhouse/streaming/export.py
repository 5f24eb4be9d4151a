"""Streaming ingestion of the wide export."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import MONEY_TOTAL_TYPE, task_days
from haulhouse.functions.durations import time_bucket
from haulhouse.functions.periods import period_of
from haulhouse.operators.constraints import accepted, flag_invalid_fields
from haulhouse.operators.keyed_table import KeyedTable
from haulhouse.operators.merging import StagedChange, MergedTable, make_aggregator
from haulhouse.operators.quarantine import stage_rejected
from haulhouse.sources import master as m
from haulhouse.sources.fleet import DataDir
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.schema import TIME, Field, optional, table
from haulhouse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    run_stream,
)

EXPORTED_TRIPS = table(
    "exported_trips",
    Field("plate", "string"),
    Field("started_at", TIME),
    Field("driver_id", "bigint"),
    optional("ended_at", TIME),
    Field("source_rows", "bigint"),
    Field("quantity", "bigint"),
    Field("package_revenue", MONEY_TOTAL_TYPE),
    key_width=3,
)
EXPORTED_EXECUTIONS = table(
    "exported_executions",
    Field("plate", "string"),
    Field("ordered_at", TIME),
    Field("task_id", "bigint"),
    Field("mechanic_id", "bigint"),
    Field("planned_at", TIME),
    Field("started_at", TIME),
    Field("ended_at", TIME),
    Field("days", "int"),
    key_width=7,
)


def stream_master_trips(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: WarehouseDir = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update package totals per trip. Package lines without a plate or a driver are quarantined.

    Each trip is stored as one row, keyed by plate, start time and driver. Its lines may arrive in any number of files
    and are not deduplicated.
    """
    layer = Layer(spark, warehouse_dir, EXPORTED_TRIPS.name)
    aggregate = make_aggregator(EXPORTED_TRIPS, ended_at="max")
    # Bucket by departure hour so that recent trips share a few buckets, then by hash so that any hour can be split.
    bucket_key = time_bucket(F.col("started_at"), 1) * 2**30 + F.pmod(
        F.xxhash64(*EXPORTED_TRIPS.key), F.lit(2**30)
    )
    trips = KeyedTable(layer, EXPORTED_TRIPS, address=bucket_key)
    measures = {
        "source_rows": F.lit(1),
        "quantity": F.expr("coalesce(quantity, 0)"),
        "package_revenue": F.expr("coalesce(quantity * unit_price, 0)"),
    }
    lines_df = m.select_fields(
        read_table_stream(spark, data_dir, m.MASTER, pace),
        m.TRIP_KEY,
        m.PACKAGE,
        ended_at=m.TRIP["ended_at"],
    )
    lines_df = lines_df.filter("started_at IS NOT NULL")
    _ingest(
        lines_df,
        trips,
        lambda df: trips.accumulate(df.withColumns(measures), aggregate),
        pace,
    )
    return trips.read()


def stream_master_tasks(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: WarehouseDir = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append task executions, deduplicated across their material rows. Incomplete executions are quarantined.

    The key is the plate, order time, task, mechanic and the planned, start and end times. Duplicates are detected
    no matter how late they arrive.
    """
    layer = Layer(spark, warehouse_dir, EXPORTED_EXECUTIONS.name)
    aggregate = make_aggregator(EXPORTED_EXECUTIONS, days="max")
    executions = MergedTable(
        layer, EXPORTED_EXECUTIONS, period_of("ordered_at"), aggregate, pace.max_pieces
    )
    master_df = read_table_stream(spark, data_dir, m.MASTER, pace)
    selected_df = m.select_fields(
        master_df,
        m.PLATE,
        m.TASK_ID,
        m.MECHANIC_ID,
        m.EXECUTION,
        ordered_at=m.ORDER["ordered_at"],
    )
    tasks_df = selected_df.filter("task_id IS NOT NULL").withColumn("days", task_days())
    _ingest(tasks_df, executions, executions.append_unseen, pace)
    return layer.read(EXPORTED_EXECUTIONS)


def _ingest(
    stream_df: DataFrame,
    target: KeyedTable | MergedTable,
    stage_rows: Callable[[DataFrame], StagedChange],
    pace: Pace,
) -> None:
    """Write rows with a complete primary key to the target, and quarantine the rest in the same commit."""
    layer, table_def = target.layer, target.table

    def stage_batch(batch_df: DataFrame) -> StagedChange:
        flagged_df = flag_invalid_fields(
            batch_df, table_def.fields[: table_def.key_width]
        )
        change = stage_rows(accepted(flagged_df))
        return StagedChange(
            change.add + stage_rejected(layer, table_def.name, flagged_df), change.drop
        )

    run_stream(stream_df, layer, stage_batch, pace)
