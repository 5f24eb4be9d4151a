"""Publish tables, views and functions to a catalog database so that any client can query them by name.

Tables are plain Parquet in the warehouse and everything else is SQL, so readers need neither the inputs nor this
library. Nothing is registered until all of a job's rows are written and validated. A rerun points the same names at new
files and leaves other database objects unchanged. Each job returns its results as read from a new session.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import STANDARD_RATES, Rates, control_total
from haulhouse.operators.constraints import REASON, flag_rows, flag_orphans
from haulhouse.plans.colocation import store_colocated
from haulhouse.plans.loading import AUDIT, build_audit_report
from haulhouse.plans.normalize.job import normalize
from haulhouse.plans.normalize.loads import LOADS as NORMALIZING_LOADS
from haulhouse.plans.star.job import store_star
from haulhouse.plans.star.loads import BOOKED_STAR
from haulhouse.plans.star.reports import (
    REPORTS,
    VIEW_SOURCE_TABLES,
    VIEWS,
    material_lookup_sql,
    query_view,
)
from haulhouse.plans.star.tables import DIM_WORKSHOP, FACT_MAINTENANCE
from haulhouse.session import run_concurrently
from haulhouse.sources.database import Database, TableLayout, ExternalTable
from haulhouse.sources.fleet import OPERATIONAL_TABLES, Fleet, FleetSource
from haulhouse.sources.layer import Layer, TablePart, WarehouseDir
from haulhouse.sources.schema import Field, Table, optional, table

# Catalog tables use dedicated layers, so rerunning another job cannot orphan their files.
PUBLISHED_TABLES = "published_tables"
PUBLISHED_STAR = "published_star"
PUBLISHED_LOADS = "published_loads"
PUBLISHED_COPIES = "published_copies"
PUBLISHED_LOOKUP = "published_lookup"

MASTER_TABLES = tuple(dict.fromkeys(load.table for load in NORMALIZING_LOADS))
PUBLISHED_AUDIT = table(
    AUDIT.name, Field("load_name", "string"), Field("row_count", "bigint")
)
MATERIAL_RANKING = table(
    "material_ranking",
    Field("workshop_id", "bigint"),
    Field("rank_offset", "int"),
    Field("material_id", "bigint"),
    optional("total_quantity", "bigint"),
    key_width=2,
)

# Expressions summed into control totals, so readers can reconcile their rows with what the job wrote.
CONTROL_TOTALS = {
    "trip": "route_price",
    "trip_package": "quantity * unit_price",
    "fact_trip": "revenue",
    "fact_maintenance": "cost",
    "report_maintenance_cost": "cost",
    "report_truck_profit": "profit",
}


def publish_warehouse(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    database: str | None = None,
    rates: Rates = STANDARD_RATES,
) -> DataFrame:
    """Publish the operational tables, the star schema, the six reports and `nth_material` to a catalog database.

    Fact tables are partitioned by `period_id`. Trips are co-bucketed with their packages, and orders with their tasks.
    Returns each of the 21 tables and six views with its `kind`, `row_count` and, where defined, `control_total`.
    """
    fleet = Fleet.open(spark, source)
    target_db = Database.for_job(spark, database, is_trial=not warehouse_dir)
    copy_layer = Layer(spark, warehouse_dir, PUBLISHED_TABLES)
    star_layer = Layer(spark, warehouse_dir, PUBLISHED_STAR)
    store_star(fleet, star_layer, rates)
    tables = store_colocated(fleet, copy_layer, target_db, by_period=False)
    for load in BOOKED_STAR:
        tables.append(
            ExternalTable(
                load.table,
                star_layer.location(*star_layer.parts(load.table)),
                TableLayout(load.partition_by),
            )
        )
    target_db.register(tables, copy_layer, star_layer)
    qualified_names = {
        table_def.name: target_db.qualified(table_def.name)
        for table_def in VIEW_SOURCE_TABLES
    }
    for name in REPORTS:
        target_db.define_view(name, VIEWS[name].format(**qualified_names))
    target_db.define_function(
        "nth_material",
        material_lookup_sql(
            f"({VIEWS[MATERIAL_RANKING.name].format(**qualified_names)})"
        ),
    )
    return describe_warehouse(target_db.as_client())


def describe_warehouse(database: Database) -> DataFrame:
    """Summarise the current contents of the tables and views created by `publish_warehouse`."""
    tables = *OPERATIONAL_TABLES, *(load.table for load in BOOKED_STAR)
    object_kinds = {table_def.name: "table" for table_def in tables} | dict.fromkeys(
        REPORTS, "view"
    )

    def summarize_object(name: str) -> DataFrame:
        labels = F.lit(name).alias("object_name"), F.lit(object_kinds[name]).alias(
            "kind"
        )
        totals = F.count("*").alias("row_count"), control_total(
            CONTROL_TOTALS.get(name)
        )
        return database.read(name).agg(*labels, *totals)

    return reduce(DataFrame.union, map(summarize_object, object_kinds))


def publish_master_tables(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    database: str | None = None,
    strict: bool = False,
    ignore_padding: bool = False,
) -> DataFrame:
    """Normalise the export and publish its 17 tables and their `load_audit` to a catalog database.

    See `normalize` for the options. With `ignore_padding`, text columns are collated so that client comparisons
    also ignore trailing spaces. Rejected rows stay quarantined in the `published_loads` layer. Returns the result of
    `describe_master_tables`.
    """
    target_db = Database.for_job(spark, database, is_trial=not warehouse_dir)
    load_layer = Layer(spark, warehouse_dir, PUBLISHED_LOADS)
    copy_layer = Layer(spark, warehouse_dir, PUBLISHED_COPIES)
    normalize(
        Fleet.open(spark, source),
        load_layer,
        strict=strict,
        ignore_padding=ignore_padding,
    )

    # A catalog table needs a single directory. Tables whose loads wrote exactly one are registered in place.
    def stage_copy(table_def: Table) -> TablePart:
        df = (
            build_audit_report(load_layer)
            if table_def is PUBLISHED_AUDIT
            else load_layer.read(table_def)
        )
        return copy_layer.stage(table_def, table_def.conform(df))

    def build_external_table(table_def: Table) -> ExternalTable:
        layer = copy_layer if copy_layer.parts(table_def) else load_layer
        return ExternalTable(
            _with_collation(table_def) if ignore_padding else table_def,
            layer.location(*layer.parts(table_def)),
        )

    tables = *MASTER_TABLES, PUBLISHED_AUDIT
    tables_to_copy = [
        table_def for table_def in tables if len(load_layer.parts(table_def)) != 1
    ]
    copy_layer.publish(
        run_concurrently(spark, stage_copy, tables_to_copy), copy_layer.parts()
    )
    target_db.create(f"{copy_layer.folder.uri()}/_database")
    target_db.register(
        [build_external_table(table_def) for table_def in tables],
        load_layer,
        copy_layer,
    )
    return describe_master_tables(target_db.as_client())


def describe_master_tables(database: Database) -> DataFrame:
    """Summarise the tables created by `publish_master_tables` and check their referential integrity.

    Returns each table's `row_count`, the `audited_rows` of its loads, the `orphan_rows` that reference a missing parent
    and, for trips and packages, a `control_total`.
    """
    load_to_table = F.create_map(
        *(
            F.lit(name)
            for load in NORMALIZING_LOADS
            for name in (load.name, load.table.name)
        )
    )
    audit_by_table = database.read(AUDIT.name).groupBy(
        load_to_table[F.col("load_name")].alias("table_name")
    )

    def summarize_table(table_def: Table) -> DataFrame:
        flagged_df = flag_rows(
            database.read(table_def.name), F.lit(None).cast("string")
        )
        for foreign_key in table_def.links:
            flagged_df = flag_orphans(
                flagged_df,
                foreign_key.name,
                database.read(foreign_key.parent.name).select(
                    foreign_key.parent.id_column
                ),
            )
        counts = F.count("*").alias("row_count"), F.count(REASON).alias("orphan_rows")
        total = control_total(CONTROL_TOTALS.get(table_def.name))
        return flagged_df.agg(F.lit(table_def.name).alias("table_name"), *counts, total)

    return (
        reduce(DataFrame.union, map(summarize_table, (*MASTER_TABLES, PUBLISHED_AUDIT)))
        .join(
            audit_by_table.agg(F.sum("row_count").alias("audited_rows")),
            "table_name",
            "left",
        )
        .select(
            "table_name", "row_count", "audited_rows", "orphan_rows", "control_total"
        )
    )


def _with_collation(table_def: Table) -> Table:
    """Apply RTRIM collation to the text columns from the export, matching how the loads compared them."""
    collated_type = "string COLLATE UTF8_BINARY_RTRIM"
    return replace(
        table_def,
        fields=tuple(
            replace(f, type=collated_type) if f.max_length else f
            for f in table_def.fields
        ),
    )


def publish_material_lookup(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the SQL function `nth_material(offset, workshop_id)` to a catalog database for any client to call.

    The maintenance fact table is written and its material ranking is precomputed in `material_ranking`, so calls never
    scan the fact table. An out-of-range offset or unknown workshop yields null. Returns the function's result for every
    workshop at every `rank_offset` from 0 to the number of materials in use.
    """
    fleet = Fleet.open(spark, source)
    target_db = Database.for_job(spark, database, is_trial=not warehouse_dir)
    layer = Layer(spark, warehouse_dir, PUBLISHED_LOOKUP)
    star = store_star(fleet, layer, only=[FACT_MAINTENANCE.name])
    layer.replace(MATERIAL_RANKING, query_view(star, MATERIAL_RANKING.name))
    target_db.create(f"{layer.folder.uri()}/_database")
    target_db.register(
        [
            ExternalTable(
                MATERIAL_RANKING, layer.location(*layer.parts(MATERIAL_RANKING))
            )
        ],
        layer,
    )
    target_db.define_function(
        "nth_material", material_lookup_sql(target_db.qualified(MATERIAL_RANKING.name))
    )

    [max_offset] = fleet.task_materials.agg(F.count_distinct("material_id")).first()
    client_spark = target_db.as_client().spark
    workshops = client_spark.read.parquet(layer.location(*layer.parts(DIM_WORKSHOP)))
    workshop_offsets = workshops.selectExpr(
        "workshop_id", f"explode(sequence(0, {max_offset})) AS rank_offset"
    )
    return workshop_offsets.selectExpr(
        "*",
        f"{target_db.qualified('nth_material')}(rank_offset, workshop_id) AS material_id",
    )
