"""Bucket and partition the operational tables for shuffle-free joins and partition pruning by period.

Trips and their packages are bucketed by `trip_id`, and orders and their tasks by `order_id`. That costs one shuffle of
each table here, and saves one in every downstream job that joins or groups by these keys.

Spark cannot split a bucket across tasks, so bucket sizes are checked first, and a table pair with a heavily skewed key
is stored unbucketed. Its joins then shuffle, and adaptive query execution splits the skewed partition.

Growing tables can be loaded incrementally as *deliveries*: partitions that each hold the new rows from one run, with
the same bucketing as earlier ones. A delivery is staged next to its table and published only once fully written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import money_sums
from haulhouse.functions.periods import period_of, with_year_and_period
from haulhouse.plans import ledger
from haulhouse.plans.updates.growth import InputChanges
from haulhouse.session import run_concurrently
from haulhouse.sources import fleet as t
from haulhouse.sources.database import Database, TableLayout, ExternalTable
from haulhouse.sources.fleet import END_PERIOD, OPERATIONAL_TABLES, Fleet, FleetSource
from haulhouse.sources.layer import Layer, TablePart, WarehouseDir
from haulhouse.sources.schema import Field, Table

log = logging.getLogger(__name__)

COLOCATED = "colocated"

ROWS_PER_BUCKET = 8_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 2**16
# Skew limit: the maximum bucket size, as a multiple of the target or mean size, whichever is larger.
MAX_OVERFILL = 4
# Each delivery adds a file to every bucket, so a table that would exceed this limit is rewritten as a single delivery.
MAX_DELIVERIES = 32

DELIVERY = Field("delivery", "int")

TablePair = tuple[Table, Table]
PAIRS = ((t.TRIPS, t.TRIP_PACKAGES), (t.WORK_ORDERS, t.ORDER_TASKS))
_PAIRED_TABLES = tuple(table for pair in PAIRS for table in pair)
_TABLE_GROUPS = (
    *PAIRS,
    *((table,) for table in OPERATIONAL_TABLES if table not in _PAIRED_TABLES),
)


def colocate_tables(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    database: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    incremental: bool = False,
) -> DataFrame:
    """Store the operational tables in a catalog database, bucketed by their join keys and partitioned by period.

    Pass `Fleet.from_catalog(spark, database)` to any job to use them. Trips and order tasks get an additional
    `end_period_id` column. A rerun writes only the tables whose input has changed. Returns the `period_activity` of the
    stored tables, for reconciliation against the source.

    With `incremental`, trips, packages, orders and tasks also get a zero-based `delivery` column. If the only changes
    are appended rows with higher ids, a rerun reads just the new files and stores those rows as the next delivery. A
    pair is fully rewritten if an existing row has changed, or if the skew limit or delivery limit would be exceeded.
    """
    target_db = Database.for_job(spark, database, is_trial=not warehouse_dir)
    fleet = Fleet.open(spark, source)
    layer = Layer(spark, warehouse_dir, COLOCATED)
    options = {
        "by_period": True,
        "rows_per_bucket": rows_per_bucket,
        "incremental": incremental,
    }
    target_db.register(store_colocated(fleet, layer, target_db, **options), layer)
    return period_activity(Fleet.from_catalog(spark, target_db.name))


def period_activity(fleet: Fleet) -> DataFrame:
    """Aggregate package revenue and trip, order and task counts by the period in which each trip or task ends."""
    trips = ledger.with_package_revenue(fleet.dated(t.TRIPS), fleet).select(
        "period_id", "trip_id", "package_revenue"
    )
    tasks = (
        fleet.dated(t.ORDER_TASKS)
        .groupBy("order_id", "period_id")
        .agg(F.count("*").alias("tasks"))
    )
    orders = tasks.join(fleet.work_orders, "order_id", "left_semi")
    return with_year_and_period(
        trips.unionByName(orders, allowMissingColumns=True)
        .groupBy("period_id")
        .agg(
            F.count("trip_id").alias("trip_count"),
            *money_sums("package_revenue"),
            F.count("order_id").alias("order_count"),
            F.expr("coalesce(sum(tasks), 0) AS task_count"),
        )
    )


def store_colocated(
    fleet: Fleet,
    layer: Layer,
    database: Database,
    by_period: bool,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    incremental: bool = False,
) -> list[ExternalTable]:
    """Refresh the layer's copies of the operational tables and return them for registration in the catalog."""
    fingerprints = {table.name: fleet.stamp(table) for table in OPERATIONAL_TABLES}
    options = [by_period, rows_per_bucket, incremental]
    previous = layer.marks["inputs"] if layer.marks.get("options") == options else {}
    stale = [
        group
        for group in _TABLE_GROUPS
        if any(fingerprints[table.name] != previous.get(table.name) for table in group)
    ]
    pairs = [group for group in stale if group in PAIRS]
    changes = (
        InputChanges(fleet, layer, _PAIRED_TABLES) if incremental and pairs else None
    )
    # Per join key: the bucket count, and the remaining row capacity of the largest bucket.
    buckets, headroom = (
        dict(layer.marks.get(name, {})) for name in ("buckets", "room")
    )

    def plan_write(pair: TablePair) -> bool:
        """Reserve capacity to append the pair's new rows and return True, or size buckets for a full rewrite."""
        join_key = pair[0].id_column
        if changes and previous and _can_append_delivery(layer, changes, pair):
            if buckets[join_key]:
                headroom[join_key] -= int(
                    _bucket_sizes(changes.new_rows, pair, buckets[join_key]).max()
                )
            if headroom[join_key] >= 0:
                return True
        buckets[join_key], headroom[join_key] = _choose_buckets(
            fleet, pair, rows_per_bucket
        )
        return False

    def build_external_table(
        table: Table, first_part: TablePart, *extra_parts: TablePart
    ) -> ExternalTable:
        join_key = next((pair[0].id_column for pair in PAIRS if table in pair), None)
        partition_fields = (
            (END_PERIOD,) if by_period and "ended_at" in table.columns else ()
        )
        partition_fields += (DELIVERY,) if incremental and join_key else ()
        layout = TableLayout(
            [field.name for field in partition_fields],
            join_key,
            buckets.get(join_key, 0),
        )
        schema = replace(table, fields=table.fields + partition_fields)
        return ExternalTable(
            schema,
            layer.location(first_part),
            layout,
            [layer.location(part) for part in extra_parts],
        )

    def stage_table(table: Table) -> TablePart:
        part = layer.new_part(table)
        delivery = len(layer.parts(table)) if table in appendable else 0
        schema, location, layout, _ = build_external_table(table, part)
        df = (changes.new_rows(table) if delivery else fleet.read(table)).withColumn(
            DELIVERY.name, F.lit(delivery)
        )
        df = (
            df.withColumn(END_PERIOD.name, period_of("ended_at"))
            if END_PERIOD in schema.fields
            else df
        )
        database.write(schema.conform(df), location, layout)
        return part

    database.create(f"{layer.folder.uri()}/_database")
    if stale:
        appendable = [
            table
            for pair in compress(
                pairs, run_concurrently(layer.spark, plan_write, pairs)
            )
            for table in pair
        ]
        to_rewrite = [
            table for group in stale for table in group if table not in appendable
        ]
        staged = run_concurrently(
            layer.spark,
            stage_table,
            to_rewrite + [table for table in appendable if changes.has_grown(table)],
        )
        metadata = dict(
            changes.marks if changes else {},
            inputs=fingerprints,
            options=options,
            buckets=buckets,
            room=headroom,
        )
        layer.publish(
            staged,
            [part for table in to_rewrite for part in layer.parts(table)],
            **metadata,
        )
    return [
        build_external_table(table, *layer.parts(table)) for table in OPERATIONAL_TABLES
    ]


def _can_append_delivery(layer: Layer, changes: InputChanges, pair: TablePair) -> bool:
    append_only = all(
        changes.state(table) in ("unchanged", "appended") for table in pair
    )
    return append_only and all(
        len(layer.parts(table)) + changes.has_grown(table) <= MAX_DELIVERIES
        for table in pair
    )


def _bucket_sizes(
    read_table: Callable[[Table], DataFrame], pair: TablePair, buckets: int
) -> np.ndarray:
    """Count rows per bucket across both tables. Null join keys never match, so they are excluded."""
    join_key = pair[0].id_column
    keys_df = reduce(
        DataFrame.union,
        (
            read_table(table).select(join_key).filter(f"{join_key} IS NOT NULL")
            for table in pair
        ),
    )
    bucket_ids, row_counts = (
        keys_df.groupBy(F.pmod(F.hash(join_key), F.lit(buckets)))
        .count()
        .toArrow()
        .columns
    )
    return np.bincount(bucket_ids.to_numpy(), row_counts.to_numpy(), buckets)


def _choose_buckets(
    fleet: Fleet, pair: TablePair, rows_per_bucket: int
) -> tuple[int, int]:
    """Return a power-of-two bucket count and the largest bucket's headroom, or (0, 0) if the key is too skewed."""
    sizes = _bucket_sizes(fleet.read, pair, MAX_BUCKETS)
    while len(sizes) > MIN_BUCKETS and 2 * sizes.mean() <= rows_per_bucket:
        sizes = sizes.reshape(2, -1).sum(axis=0)
    if (
        headroom := MAX_OVERFILL * max(rows_per_bucket, sizes.mean()) - sizes.max()
    ) >= 0:
        return len(sizes), int(headroom)
    join_key = pair[0].id_column
    log.warning(
        "One bucket of %s would hold %d of %d rows, so none are made",
        join_key,
        sizes.max(),
        sizes.sum(),
    )
    return 0, 0
