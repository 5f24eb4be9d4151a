"""Integrity constraint checks for stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.rows import stack_rows
from haulhouse.operators.constraints import find_orphans, count_rule_violations
from haulhouse.sources.fleet import OPERATIONAL_TABLES, Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.schema import Field, Table, table

QUALITY = "quality"

DANGLING_REFERENCES = table(
    "dangling_references",
    Field("child_table", "string"),
    Field("child_column", "string"),
    Field("child_id", "bigint"),
    Field("missing_id", "bigint"),
    key_width=3,
)


def check_foreign_keys(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Count null and orphaned values for every foreign key in the operational tables.

    Orphaned rows are recorded in `dangling_references`, each with the missing parent ID.
    """
    fleet = Fleet.open(spark, source)
    child_tables = [child for child in OPERATIONAL_TABLES if child.links]
    orphan_dfs = [
        find_orphans(fleet.read(child), fk, fleet.read(fk.parent))
        .selectExpr(f"'{child.name}'", f"'{fk.name}'", child.id_column, fk.name)
        .toDF(*DANGLING_REFERENCES.columns)
        for child in child_tables
        for fk in child.links
    ]
    layer = Layer(spark, warehouse_dir, QUALITY)
    orphan_counts = (
        layer.replace(DANGLING_REFERENCES, reduce(DataFrame.union, orphan_dfs))
        .groupBy("child_table", "child_column")
        .agg(
            F.count("*").alias("orphan_rows"),
            F.count_distinct("missing_id").alias("orphan_keys"),
        )
    )
    return (
        reduce(
            DataFrame.union,
            [_null_counts(fleet.read(child), child) for child in child_tables],
        )
        .join(orphan_counts, ["child_table", "child_column"], "left")
        .fillna(0)
        .withColumn("passed", F.col("orphan_rows") == 0)
    )


def _null_counts(df: DataFrame, child: Table) -> DataFrame:
    count_exprs = [
        (f"'{child.name}'", f"'{fk.name}'", "count(*)", f"count_if({fk.name} IS NULL)")
        for fk in child.links
    ]
    return df.select(
        stack_rows(
            count_exprs, "child_table", "child_column", "child_rows", "null_rows"
        )
    )


def check_table_rules(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Count the rows that violate each primary key, foreign key, not-null and length rule of the operational tables."""
    fleet = Fleet.open(spark, source)
    return reduce(
        DataFrame.union,
        [
            count_rule_violations(table_def, fleet.read)
            for table_def in OPERATIONAL_TABLES
        ],
    )
