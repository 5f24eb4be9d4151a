"""Streaming jobs that update the repair tables as work orders and their tasks arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.functions.durations import days_crossed, hours_interval, time_bucket
from haulhouse.functions.periods import period_of
from haulhouse.operators.keyed_table import KeyedTable
from haulhouse.operators.merging import StagedChange, make_aggregator
from haulhouse.sources.fleet import ORDER_TASKS, WORK_ORDERS, DataDir
from haulhouse.sources.layer import Layer, TablePart, WarehouseDir
from haulhouse.sources.schema import TIME, Field, optional, table
from haulhouse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    run_stream,
)

SESSION_GAP_HOURS = 14 * 24
TRUCK_BUCKETS = 8

# `workshop_ids` holds distinct values, so its size is bounded by the number of workshops.
REPAIR_SESSIONS = table(
    "repair_spells",
    Field("truck_id", "bigint"),
    Field("first_ordered_at", TIME),
    Field("last_ordered_at", TIME),
    Field("order_count", "bigint"),
    Field("workshop_ids", "array<bigint>"),
    key_width=2,
)
# A row with a null `ordered_at` aggregates tasks whose order has not arrived yet.
ORDER_PROGRESS = table(
    "order_progress",
    Field("order_id", "bigint"),
    optional("ordered_at", TIME),
    optional("truck_id", "bigint"),
    Field("task_count", "bigint"),
    optional("first_started_at", TIME),
    optional("last_ended_at", TIME),
)


def stream_repair_spells(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: WarehouseDir = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each truck's work orders with a maximum gap of 14 days. A late order may merge two sessions.

    A long session indicates recurring repairs. Returns one row per session, with order and distinct workshop counts.
    """
    layer = Layer(spark, warehouse_dir, REPAIR_SESSIONS.name)

    def stage_batch(batch_df: DataFrame) -> StagedChange:
        affected_parts = _find_affected_parts(layer, batch_df)
        existing_df = layer.read(REPAIR_SESSIONS, affected_parts)
        truck_ids_df = batch_df.select("truck_id").distinct()
        merged_df = REPAIR_SESSIONS.conform(
            _sessionize(
                batch_df.union(existing_df.join(truck_ids_df, "truck_id", "left_semi"))
            )
        )
        sessions_df = merged_df.union(
            existing_df.join(truck_ids_df, "truck_id", "left_anti")
        )
        staged_parts = layer.stage_by(
            REPAIR_SESSIONS,
            sessions_df,
            _partition_key(F.col("last_ordered_at")),
            gather=True,
        )
        return StagedChange(staged_parts, affected_parts)

    # Each order starts as a single-order session.
    orders_df = (
        read_table_stream(spark, data_dir, WORK_ORDERS, pace)
        .filter("truck_id IS NOT NULL AND ordered_at IS NOT NULL")
        .selectExpr(
            "truck_id",
            "ordered_at",
            "ordered_at",
            "1 AS order_count",
            "array(workshop_id)",
        )
        .toDF(*REPAIR_SESSIONS.columns)
    )
    run_stream(orders_df, layer, stage_batch, pace)
    return (
        layer.read(REPAIR_SESSIONS)
        .withColumn("workshops", F.size("workshop_ids").cast("bigint"))
        .drop("workshop_ids")
    )


def _partition_key(timestamp: Column) -> Column:
    """Return the partition key. Sessions are partitioned by end period, then by a hash bucket of `truck_id`."""
    return period_of(timestamp) * TRUCK_BUCKETS + F.pmod(
        F.xxhash64("truck_id"), F.lit(TRUCK_BUCKETS)
    )


def _find_affected_parts(layer: Layer, batch_df: DataFrame) -> list[TablePart]:
    """Return the parts that a new order maps to, or that hold a session within 14 days of its truck's new orders."""
    existing_parts = layer.parts(REPAIR_SESSIONS)
    if not existing_parts:
        return []
    gap = hours_interval(SESSION_GAP_HOURS)
    bounds_df = batch_df.groupBy("truck_id").agg(
        (F.min("first_ordered_at") - gap).alias("since"),
        (F.max("last_ordered_at") + gap).alias("until"),
    )
    start_keys = [
        start
        for (start,) in bounds_df.select(_partition_key(F.col("since")))
        .distinct()
        .collect()
    ]
    max_key = max(int(part.name) for part in existing_parts)
    candidate_keys = {
        str(key)
        for start in start_keys
        for key in range(start, max_key + 1, TRUCK_BUCKETS)
    }
    nearby_df = layer.read(
        REPAIR_SESSIONS,
        [part for part in existing_parts if part.name in candidate_keys],
    ).join(bounds_df, "truck_id")
    nearby_df = nearby_df.filter(
        "last_ordered_at >= since AND first_ordered_at <= until"
    ).select(REPAIR_SESSIONS.columns)
    affected_keys = (
        nearby_df.union(batch_df)
        .select(_partition_key(F.col("last_ordered_at")))
        .distinct()
        .collect()
    )
    return [part for part in existing_parts if (int(part.name),) in affected_keys]


def _sessionize(sessions_df: DataFrame) -> DataFrame:
    """Merge each truck's partial sessions that overlap or fall within the session gap.

    Sessions that start in the same 14-day bucket always merge, so they are pre-aggregated. This limits the window
    input to 27 rows per truck per year, regardless of the number of orders.
    """
    bucketed_df = _aggregate_sessions(
        sessions_df.withColumn(
            "spell", time_bucket(F.col("first_ordered_at"), SESSION_GAP_HOURS)
        )
    )
    truck_window = Window.partitionBy("truck_id").orderBy("first_ordered_at")
    max_prev_end = F.max("last_ordered_at").over(
        truck_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = bucketed_df.withColumn(
        "after_gap",
        F.col("first_ordered_at") > max_prev_end + hours_interval(SESSION_GAP_HOURS),
    )
    return _aggregate_sessions(
        gaps_df.withColumn("spell", F.count_if("after_gap").over(truck_window))
    )


def _aggregate_sessions(sessions_df: DataFrame) -> DataFrame:
    return (
        sessions_df.select(
            "*", F.posexplode_outer("workshop_ids").alias("position", "workshop_id")
        )
        .groupBy("truck_id", "spell")
        .agg(
            F.min("first_ordered_at").alias("first_ordered_at"),
            F.max("last_ordered_at").alias("last_ordered_at"),
            F.expr("sum(IF(position > 0, 0, order_count)) AS order_count"),
            F.collect_set("workshop_id").alias("workshop_ids"),
        )
    )


def stream_order_progress(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: WarehouseDir = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each order's wait time and downtime, whether the order or its tasks arrive first.

    Each stream upserts its own columns of a single row per order, so tasks need not be buffered for a join.
    """
    layer = Layer(spark, warehouse_dir, ORDER_PROGRESS.name)
    orders_df = read_table_stream(spark, data_dir, WORK_ORDERS, pace).selectExpr(
        "order_id", "ordered_at", "truck_id", "0 AS task_count"
    )
    tasks_df = read_table_stream(spark, data_dir, ORDER_TASKS, pace).selectExpr(
        "order_id",
        "1 AS task_count",
        "started_at AS first_started_at",
        "ended_at AS last_ended_at",
    )
    aggregate = make_aggregator(
        ORDER_PROGRESS,
        ordered_at="max",
        truck_id="max",
        first_started_at="min",
        last_ended_at="max",
    )
    # Order ids increase monotonically, so in-progress orders share a few buckets.
    progress = KeyedTable(layer, ORDER_PROGRESS, address=F.col("order_id"))
    updates_df = orders_df.unionByName(tasks_df, allowMissingColumns=True).filter(
        "order_id IS NOT NULL"
    )
    run_stream(
        updates_df,
        layer,
        lambda batch_df: progress.accumulate(batch_df, aggregate),
        pace,
    )
    durations = {
        "wait_days": days_crossed("ordered_at", "first_started_at"),
        "downtime_days": days_crossed("first_started_at", "last_ended_at"),
    }
    return (
        progress.read()
        .filter("ordered_at IS NOT NULL")
        .withColumns(durations)
        .drop("ordered_at")
    )
