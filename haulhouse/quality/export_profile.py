"""Sketch-based profiling of the wide master export. Each profile scans a column once and shuffles only sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.sketches import distinct_estimate, distinct_sketch
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.master import MASTER
from haulhouse.sources.schema import create_local_df

# Columns that the loads use as join and grouping keys.
KEY_COLUMNS = (
    "camion_patente",
    "chofer_nro_legajo",
    "mecanico_nro_legajo",
    "recorrido_ciudad_origen",
    "taller_mail",
    "tarea_descripcion",
    "material_cod",
)

# Tracking this many keys keeps the count error below 0.05% of the sketched rows.
TRACKED_KEYS = 6000
HOT_KEY_THRESHOLD = 0.015
SKETCHES_PER_MERGE = 512
# Several narrow scans over disjoint columns are faster than one scan of all 58.
COLUMNS_PER_SCAN = 10


def approx_master_profile(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Return each column's non-null count and approximate distinct count (within a few percent), for sizing loads."""
    master = Fleet.open(spark, source).master
    column_offsets = range(0, len(MASTER.columns), COLUMNS_PER_SCAN)
    hashed_df = reduce(
        DataFrame.union, [_hashed_cells(master, offset) for offset in column_offsets]
    )
    columns_df = create_local_df(
        spark, enumerate(MASTER.columns), "position int, column_name string"
    )
    return (
        _group_for_partial_merge(hashed_df, "position")
        .agg(
            F.count("*").alias("filled_rows"), distinct_sketch("value").alias("sketch")
        )
        .groupBy("position")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            distinct_estimate("sketch").alias("estimate"),
        )
        .join(columns_df, "position", "right")
        .fillna(0)
        .selectExpr(
            "column_name",
            "filled_rows",
            "least(estimate, filled_rows) AS distinct_estimate",
        )
    )


def approx_hot_keys(
    spark: SparkSession, source: FleetSource, hot_share: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find lookup keys (plates, employee IDs, etc.) estimated to cover at least `hot_share` of their non-null rows.

    These keys cause join skew in the loads. `filled_rows` is exact and `row_estimate` is a close approximation.
    """
    keys_df = Fleet.open(spark, source).master.selectExpr(
        *(f"string({name}) AS {name}" for name in KEY_COLUMNS)
    )
    sketch_expr = f"approx_top_k_accumulate(value, {TRACKED_KEYS}) AS sketch"
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_KEYS}), {int(1 / hot_share) + 1})"
    return (
        _group_for_partial_merge(
            keys_df.unpivot([], keys_df.columns, "column_name", "value"), "column_name"
        )
        .agg(F.count("*").alias("filled_rows"), F.expr(sketch_expr))
        .groupBy("column_name")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            F.expr(top_k_expr).alias("frequent"),
        )
        .selectExpr(
            "column_name",
            "filled_rows",
            "inline(frequent) AS (key_value, row_estimate)",
        )
        .filter(F.col("row_estimate") >= F.col("filled_rows") * hot_share)
        .select("column_name", "key_value", "filled_rows", "row_estimate")
    )


def _hashed_cells(master: DataFrame, first: int) -> DataFrame:
    """Unpivot a batch of columns, starting at index `first`, into (position, value) rows.

    Values are hashed because the sketch does not support timestamps or decimals and ignores empty strings.
    """
    hash_exprs = [
        f"IF({name} IS NULL, NULL, xxhash64({name}))"
        for name in MASTER.columns[first:][:COLUMNS_PER_SCAN]
    ]
    exploded_df = master.selectExpr(
        f"posexplode(array({', '.join(hash_exprs)})) AS (place, value)"
    )
    return exploded_df.selectExpr(f"{first} + place AS position", "value")


def _group_for_partial_merge(df: DataFrame, column: str) -> GroupedData:
    """Group non-null values by `column` and partition range for the first stage of a two-stage aggregation.

    Each scan task produces one sketch per column, which adds up to too many to merge in a single task.
    """
    partition_group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    return (
        df.filter("value IS NOT NULL")
        .withColumn("neighbours", partition_group)
        .groupBy(column, "neighbours")
    )
