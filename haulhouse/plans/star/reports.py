"""The six booked reports and the n-th material lookup, as named views over the star schema.

They are written in SQL so that temporary views and catalog views share one definition. A report job reads the star
schema in its `warehouse_dir` if it is up to date, and otherwise computes what it needs from the operational tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulhouse.functions.costs import MONEY_TOTAL_TYPE, STANDARD_RATES, Rates
from haulhouse.plans.star.loads import BOOKED_STAR, LOADS, STAR, Star, is_current
from haulhouse.sources.fleet import TASK_MATERIALS, Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir

TOP_TASKS = 5
TOP_MATERIALS = 10

# Tables that a view's SQL can reference as `{table_name}` placeholders.
VIEW_SOURCE_TABLES = (*(load.table for load in BOOKED_STAR), TASK_MATERIALS)
# Session config key for the URI of the persisted star schema, if any, that backs the temporary views.
_VIEW_SOURCE_KEY = "haulhouse.viewedStar"


def _maintenance_by_plate_sql(agg_expr: str, *keys: str) -> str:
    """Build SQL that pre-aggregates a measure by truck and period label across years, keeping the join to plates small."""
    group_exprs = ", ".join(
        ["truck_id", "concat(period_id % 10, 'Q') AS period", *keys]
    )
    return f"(SELECT {group_exprs}, {agg_expr} FROM {{fact_maintenance}} GROUP BY ALL) JOIN {{dim_truck}} USING (truck_id)"


def _rank_sql(
    scores_sql: str, group_column: str, item_column: str, score_column: str
) -> str:
    window_spec = f"PARTITION BY {group_column} ORDER BY {score_column} DESC NULLS LAST, {item_column}"
    return f"(SELECT *, row_number() OVER ({window_spec}) AS rank FROM ({scores_sql}))"


def _pivot_top_n_sql(ranked_sql: str, group: str, item: str, top_n: int) -> str:
    columns = ", ".join(
        f"max(IF(rank = {n}, {item}_id, NULL)) AS {item}_{n}"
        for n in range(1, top_n + 1)
    )
    pivot_sql = f"SELECT {group}_id, {columns} FROM {ranked_sql} WHERE rank <= {top_n} GROUP BY ALL"
    names_sql = f"SELECT {group}_id, name AS {group} FROM {{dim_{group}}}"
    return f"SELECT * FROM ({names_sql}) JOIN ({pivot_sql}) USING ({group}_id)"


_TASK_CELLS = (
    "SELECT model_id, task_id, count(*) AS cells FROM {fact_maintenance} GROUP BY ALL"
)

# Pre-aggregate fact rows before joining to materials to limit fan-out.
_MATERIAL_TOTALS = """
    SELECT workshop_id, material_id, sum(uses * quantity) AS total_quantity
    FROM (SELECT workshop_id, task_id, count(*) AS uses FROM {fact_maintenance} GROUP BY ALL)
    JOIN {task_materials} USING (task_id)
    WHERE material_id IS NOT NULL
    GROUP BY ALL
"""
_RANKED_MATERIALS = _rank_sql(
    _MATERIAL_TOTALS, "workshop_id", "material_id", "total_quantity"
)

VIEWS = {
    "report_max_downtime": f"""
        SELECT plate, period, max(days) AS max_downtime_days
        FROM {_maintenance_by_plate_sql("max(downtime_days) AS days")}
        GROUP BY ALL
    """,
    "report_maintenance_cost": f"""
        SELECT plate, period, name AS workshop, CAST(sum(cost) AS {MONEY_TOTAL_TYPE}) AS cost
        FROM {_maintenance_by_plate_sql("sum(cost) AS cost", "workshop_id")} JOIN {{dim_workshop}} USING (workshop_id)
        GROUP BY ALL
    """,
    "report_task_deviation": """
        SELECT workshop.name AS workshop, task.name AS task, avg(avg_deviation) AS avg_deviation
        FROM {fact_maintenance}
        JOIN {dim_workshop} AS workshop USING (workshop_id)
        JOIN {dim_task} AS task USING (task_id)
        GROUP BY ALL
    """,
    "report_top_tasks": _pivot_top_n_sql(
        _rank_sql(_TASK_CELLS, "model_id", "task_id", "cells"),
        "model",
        "task",
        TOP_TASKS,
    ),
    "report_top_materials": _pivot_top_n_sql(
        _RANKED_MATERIALS, "workshop", "material", TOP_MATERIALS
    ),
    # Booked profit sums over the cross join of each truck's trip and maintenance fact rows. Multiplying each side's
    # total by the other side's row count gives the same result without the fan-out.
    "report_truck_profit": f"""
        SELECT plate, CAST(sum(margin * maintenance_cells - cost * trip_cells) AS {MONEY_TOTAL_TYPE}) AS profit
        FROM (
            SELECT truck_id, count(*) AS trip_cells, sum(revenue - driver_cost - fuel_cost) AS margin
            FROM {{fact_trip}} GROUP BY ALL
        )
        JOIN (
            SELECT truck_id, count(*) AS maintenance_cells, sum(cost) AS cost FROM {{fact_maintenance}} GROUP BY ALL
        ) USING (truck_id)
        JOIN {{dim_truck}} USING (truck_id)
        GROUP BY ALL
    """,
    "material_ranking": f"""
        SELECT workshop_id, rank - 1 AS rank_offset, material_id, total_quantity FROM {_RANKED_MATERIALS}
    """,
}
REPORTS = [name for name in VIEWS if name.startswith("report_")]


def material_lookup_sql(ranking_view: str = "material_ranking") -> str:
    """Build the signature and body of the SQL function `nth_material(offset, workshop_id)`, excluding its name.

    Spark rewrites calls as a join with `ranking_view`, so the arguments can be columns from a table of any size.
    """
    return f"""
        (`offset` BIGINT, workshop_id BIGINT) RETURNS BIGINT
        COMMENT 'The material at this offset, from 0, among those that a workshop uses most. Null past the end.'
        RETURN SELECT max(ranked.material_id)
               FROM {ranking_view} AS ranked
               WHERE ranked.rank_offset = nth_material.`offset` AND ranked.workshop_id = nth_material.workshop_id
    """


_NTH_MATERIAL_FUNCTION = (
    f"CREATE OR REPLACE TEMPORARY FUNCTION nth_material {material_lookup_sql()}"
)


def query_view(star: Star, name: str) -> DataFrame:
    """Run the named query from `VIEWS` against the star schema."""
    referenced_tables = {
        table.name: star.read(table)
        for table in VIEW_SOURCE_TABLES
        if f"{{{table.name}}}" in VIEWS[name]
    }
    return star.spark.sql(VIEWS[name], **referenced_tables)


def publish_reports(star: Star) -> None:
    """Register all reports as temporary views, along with the SQL function `nth_material(offset, workshop_id)`."""
    for name in VIEWS:
        query_view(star, name).createOrReplaceTempView(name)
    star.spark.sql(_NTH_MATERIAL_FUNCTION)
    record_view_source(star)


def record_view_source(star: Star) -> None:
    """Record which warehouse backs the temporary views, using a canonical URI so equivalent paths compare equal."""
    star.spark.conf.set(_VIEW_SOURCE_KEY, star.layer.folder.uri() if star.layer else "")


def drop_report_views(layer: Layer, *other_views: str) -> None:
    """Drop the temporary views if this layer backs them, so they don't serve stale data once it is unpublished."""
    if layer.spark.conf.get(_VIEW_SOURCE_KEY, "") == layer.folder.uri():
        for name in (*VIEWS, *(load.table.name for load in LOADS), *other_views):
            layer.spark.catalog.dropTempView(name)
        layer.spark.conf.unset(_VIEW_SOURCE_KEY)


def _get_report(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir,
    name: str,
    rates: Rates = STANDARD_RATES,
) -> DataFrame:
    """Return the named report from the persisted star schema if it is up to date, otherwise compute it on demand.

    A computed report is also registered as a temporary view, unless that would replace one backed by persisted tables.
    """
    fleet = Fleet.open(spark, source)
    layer = warehouse_dir and Layer(spark, warehouse_dir, STAR)
    if layer and is_current(layer, fleet, rates):
        publish_reports(Star(spark, fleet, rates, layer))
        return spark.table(name)
    report = query_view(Star(spark, fleet, rates), name)
    if not spark.conf.get(_VIEW_SOURCE_KEY, ""):
        report.createOrReplaceTempView(name)
    return report


def report_max_downtime(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Report the maximum downtime per plate and period, across all years.

    Trucks that share a plate are grouped together. Also published as a view of the same name.
    """
    return _get_report(spark, source, warehouse_dir, "report_max_downtime")


def report_maintenance_cost(
    spark: SparkSession,
    source: FleetSource,
    rates: Rates = STANDARD_RATES,
    warehouse_dir: WarehouseDir = None,
) -> DataFrame:
    """Report booked maintenance cost per plate, period and workshop, across all years.

    Rows are grouped by plate and workshop name rather than id. Also published as a view of the same name.
    """
    return _get_report(spark, source, warehouse_dir, "report_maintenance_cost", rates)


def report_task_deviation(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Report estimated minus actual days per workshop and task, as an unweighted mean over fact rows.

    Positive means faster than estimated. Also published as a view of the same name.
    """
    return _get_report(spark, source, warehouse_dir, "report_task_deviation")


def report_top_tasks(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Report the top five tasks per truck model by fact row count, pivoted into columns.

    Ties are broken by lowest task id, and unfilled ranks are null. Also published as a view of the same name.
    """
    return _get_report(spark, source, warehouse_dir, "report_top_tasks")


def report_top_materials(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Report the top ten materials per workshop by quantity, pivoted into columns, counting each fact row once.

    Materials with a null quantity rank last, and ties are broken by lowest id. Also published as a view of the same
    name.
    """
    return _get_report(spark, source, warehouse_dir, "report_top_materials")


def report_truck_profit(
    spark: SparkSession,
    source: FleetSource,
    rates: Rates = STANDARD_RATES,
    warehouse_dir: WarehouseDir = None,
) -> DataFrame:
    """Report booked profit per plate, including the double counting from joining trip and maintenance facts on truck.

    Only trucks with both trips and maintenance are included. For actual profit see `report_truck_profit_corrected`. Also
    published as a view of the same name.
    """
    return _get_report(spark, source, warehouse_dir, "report_truck_profit", rates)


def nth_material(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Rank each workshop's materials by descending quantity used, starting at offset 0.

    Also registers the SQL function `nth_material(offset, workshop_id)`, which returns null for out-of-range offsets.
    """
    ranking = _get_report(spark, source, warehouse_dir, "material_ranking")
    spark.sql(_NTH_MATERIAL_FUNCTION)
    return ranking
