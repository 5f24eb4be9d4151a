"""Insert-only merge of additional exports into the operational tables.

Each export is normalised independently, then matched to stored rows on `NATURAL_KEYS`, where a foreign key represents
its parent's natural key. Tables are merged in dependency order. Each produces a mapping from export ids and matching
stored ids to one id per natural key, so a child table can be matched on just a few of its own columns.

Stored rows are never updated or rewritten: each merge appends one part to each table. All twelve parts are published
atomically with the audit and the rejected rows, so an interrupted merge adds nothing.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import localcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import MONEY_TOTAL_TYPE, control_total
from haulhouse.operators.constraints import REASON, accepted, flag_rows
from haulhouse.operators.quarantine import QUARANTINE, rejected_rows
from haulhouse.operators.skew import splittable
from haulhouse.plans.normalize.job import normalize
from haulhouse.plans.normalize.views import normalized_fleet
from haulhouse.session import run_concurrently
from haulhouse.sources import fleet as t
from haulhouse.sources.fleet import MATERIALS, Fleet, FleetSource
from haulhouse.sources.layer import Layer, TablePart, WarehouseDir
from haulhouse.sources.master import MASTER
from haulhouse.sources.schema import (
    TIME,
    Field,
    Table,
    foreign_key,
    create_local_df,
    optional,
    table,
)
from haulhouse.sources.scratch import (
    materialize_with_metrics,
    release,
    new_scratch_path,
)

MERGED = "merged"
FOLLOWUP = "fleet_followup"

# Columns used to match rows. Comparison is null-safe, and strings must match exactly.
NATURAL_KEYS = {
    t.TRUCK_MODELS: ("name", "tank_capacity", "load_capacity", "max_speed"),
    t.ROUTES: ("origin_city", "destination_city"),
    t.WORKSHOPS: ("email", "address"),
    MATERIALS: ("code",),
    t.EMPLOYEES: ("employee_id",),
    t.REPAIR_TASKS: ("task_id",),
    t.TRUCKS: ("plate",),
    t.TASK_MATERIALS: ("task_id", "material_id"),
    t.TRIPS: (
        "started_at",
        "ended_at",
        "fuel_used",
        "route_price",
        "driver_id",
        "route_id",
        "truck_id",
    ),
    t.WORK_ORDERS: ("ordered_at", "truck_id"),
    t.TRIP_PACKAGES: ("trip_id", "package_type", "unit_price"),
    t.ORDER_TASKS: (
        "order_id",
        "task_name",
        "mechanic_id",
        "planned_at",
        "started_at",
        "ended_at",
    ),
}
# Employee and task ids come from the export. A mismatch in these columns means the id refers to another person or task.
VERIFICATION_COLUMNS = {t.EMPLOYEES: "national_id", t.REPAIR_TASKS: "name"}
CONTROL_TOTALS = {t.TRIPS: "route_price", t.TRIP_PACKAGES: "quantity * unit_price"}

MERGE_AUDIT = table(
    "merge_audit",
    Field("merge_number", "int"),
    Field("table_name", "string"),
    Field("export_name", "string"),
    *(
        Field(name, "bigint")
        for name in ("rows_before", "known", "added", "rows_after")
    ),
    optional("control_total", MONEY_TOTAL_TYPE),
    key_width=2,
)
MERGE_QUARANTINE = table(
    "merge_quarantine", Field("export_name", "string"), *QUARANTINE.fields, key_width=0
)
# Per-table metrics: the audit schema without `merge_number` and `export_name`.
_COUNTS_SCHEMA = table("counts", MERGE_AUDIT.fields[1], *MERGE_AUDIT.fields[3:]).ddl


def merge_export(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir, export: str
) -> DataFrame:
    """Merge the named export into the warehouse's twelve merged tables and return its audit rows.

    The first merge seeds the tables from the source; `materials` starts empty if it is missing. Later merges read only
    their export from the source. Each natural key in the export counts once as `known` or `added`. If it has several
    versions, any one of them may be used.

    Rows that reuse a stored employee id with a different national id, or a stored task id with a different name, are
    quarantined along with their dependent rows and any rows rejected by normalisation. New ids never collide with
    stored ids or orphaned foreign keys. Merging the same export again inserts nothing.
    """
    fleet = Fleet.open(spark, source)
    layer = Layer(spark, warehouse_dir, MERGED)
    export_table = replace(MASTER, name=export)
    fleet.verify(export_table)
    if not layer.version:
        seed_tables = [
            target
            for target in NATURAL_KEYS
            if target is not MATERIALS or fleet.has(target)
        ]
        layer.publish(
            run_concurrently(
                spark,
                lambda target: layer.stage(target, fleet.read(target), "given"),
                seed_tables,
            )
        )
    export_source = Fleet(
        lambda _: fleet.read(export_table), lambda _: fleet.stamp(export_table)
    )
    normalized = normalize(
        export_source,
        Layer(spark, warehouse_dir, f"{MERGED}_{export}"),
        resume=True,
        share_scans=True,
    )

    merge = _ExportMerge(layer, normalized_fleet(normalized), export)
    for depth in sorted(set(map(_dependency_depth, NATURAL_KEYS))):
        run_concurrently(
            spark,
            merge.stage,
            [target for target in NATURAL_KEYS if _dependency_depth(target) == depth],
        )
    rejected_df = reduce(
        DataFrame.union, merge.rejected.values(), normalized.read(QUARANTINE)
    )
    metadata = {
        "export_name": F.lit(export),
        "merge_number": F.lit(len(layer.parts(MERGE_AUDIT)) + 1),
    }
    outputs = {
        MERGE_AUDIT: create_local_df(spark, merge.audits, _COUNTS_SCHEMA).coalesce(1),
        MERGE_QUARANTINE: rejected_df,
    }
    audit_part, quarantine_part = run_concurrently(
        spark,
        lambda target: layer.stage(
            target, target.conform(outputs[target].withColumns(metadata)), export
        ),
        list(outputs),
    )
    superseded_parts = [
        part for part in layer.parts(MERGE_QUARANTINE) if part.name == export
    ]
    layer.publish([*merge.additions, audit_part, quarantine_part], superseded_parts)
    merge.close()
    return layer.read(MERGE_AUDIT, [audit_part])


def merge_master_into_tables(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    export: str = MASTER.name,
) -> DataFrame:
    """Insert an export's new entities, trips and orders into the operational tables and return counts per table.

    `export` is the export's table name. See `merge_export` for the rules and `merged_fleet` for the resulting tables.
    """
    return merge_export(spark, source, warehouse_dir, export).drop(
        "merge_number", "export_name", "control_total"
    )


def merge_followup_into_tables(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Merge `fleet_master` and then the overlapping `fleet_followup`, and return the audit rows of both merges.

    Rows present in both exports are inserted once. New lines are still added to existing trips, orders and tasks.
    """
    warehouse_dir = warehouse_dir or new_scratch_path(spark, "warehouse")
    master_audit, followup_audit = (
        merge_export(spark, source, warehouse_dir, export)
        for export in (MASTER.name, FOLLOWUP)
    )
    return master_audit.union(followup_audit).select(
        "export_name", "table_name", *MERGE_AUDIT.columns[3:]
    )


def merged_fleet(spark: SparkSession, warehouse_dir: WarehouseDir) -> Fleet:
    """Return the warehouse's merged tables for use by downstream jobs."""
    layer = Layer(spark, warehouse_dir, MERGED)

    def read_table(table_def: Table) -> DataFrame:
        if not layer.version or table_def not in NATURAL_KEYS:
            raise FileNotFoundError(
                f"{layer.folder.path} holds no {table_def.name} table"
            )
        return layer.read(table_def)

    return Fleet(
        read_table,
        lambda table_def: " ".join(part.directory for part in layer.parts(table_def)),
    )


def _get_foreign_keys(child: Table) -> list[Field]:
    return (
        [*child.links, foreign_key("material_id", MATERIALS)]
        if child is t.TASK_MATERIALS
        else child.links
    )


def _dependency_depth(child: Table) -> int:
    return max(
        (1 + _dependency_depth(fk.parent) for fk in _get_foreign_keys(child)), default=0
    )


class _ExportMerge:
    """Tracks the merge of one export into the stored tables. Parent tables must be staged before their children."""

    def __init__(self, layer: Layer, export_tables: Fleet, export: str) -> None:
        self.additions: list[TablePart] = []
        self.audits: list[tuple] = []
        self.rejected: dict[Table, DataFrame] = {}
        self._layer = layer
        self._sent = export_tables
        self._export = export
        self._stored = _summarise_tables(layer)
        self._highest_ids = _highest_ids(self._stored)
        self._screened_copies: list[DataFrame] = []
        self._id_maps: dict[Table, DataFrame] = {}
        self._found: dict[Table, dict] = {}

    def stage(self, target: Table) -> None:
        """Stage one export row for each natural key that is not yet in the target table."""
        flagged_df = self._screened(target)
        # The normalised export has no orphaned foreign keys, so only a conflict or a rejected parent can reject a row.
        if target in VERIFICATION_COLUMNS:
            flagged_df, validation_metrics = materialize_with_metrics(
                flagged_df, "screened", conflicts=F.count(REASON)
            )
            self._screened_copies.append(flagged_df)
            may_reject = validation_metrics["conflicts"] > 0
        else:
            may_reject = any(
                fk.parent in self.rejected for fk in _get_foreign_keys(target)
            )
        if may_reject:
            self.rejected[target] = rejected_rows(flagged_df, target.name)
        valid_df = accepted(flagged_df)
        id_column = target.id_column
        is_chosen = F.expr("NOT is_stored AND id = chosen_id")
        id_map, match_metrics = self._id_maps[target], self._found[target] = (
            materialize_with_metrics(
                self._id_map(target, valid_df),
                "ids",
                known=F.count_if(is_chosen & F.col("is_known")),
                added=F.count_if(is_chosen & ~F.col("is_known")),
                lowest=F.expr("min(IF(is_stored, id, NULL))"),
                highest=F.expr("max(IF(is_stored, id, NULL))"),
            )
        )
        write_metrics = {"row_count": 0, "control_total": 0}
        if match_metrics["added"]:
            new_ids = id_map.filter(is_chosen & ~F.col("is_known")).selectExpr(
                f"id AS {id_column}", "merged_id"
            )
            inserts_df = valid_df.join(new_ids, id_column).withColumn(
                id_column, F.col("merged_id")
            )
            if target is t.TASK_MATERIALS:
                prices = self._merged(MATERIALS).selectExpr(
                    "material_id", "price AS material_price"
                )
                inserts_df = inserts_df.drop("material_price").join(
                    prices, "material_id"
                )
            write_metrics = self._add(target, target.conform(inserts_df))
        self._audit(target, match_metrics, write_metrics)

    def close(self) -> None:
        release(*self._id_maps.values(), *self._screened_copies)

    def _add(self, target: Table, df: DataFrame) -> dict:
        """Stage new rows for a table and return the `row_count` and `control_total` observed during the write."""
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.count("*").alias("row_count"),
            control_total(CONTROL_TOTALS.get(target)),
        )
        self.additions.append(self._layer.stage(target, observed_df, self._export))
        return observation.get

    def _audit(self, target: Table, match_metrics: dict, write_metrics: dict) -> None:
        """Record the merged table's audit totals, combining existing and newly written rows."""
        summaries = (
            [write_metrics, self._stored[target.name]]
            if target.name in self._stored
            else [write_metrics]
        )
        rows_after = sum(summary["row_count"] for summary in summaries)
        # Python's default decimal precision would round the total to 28 digits.
        with localcontext(prec=38):
            total = (
                sum(summary["control_total"] for summary in summaries)
                if target in CONTROL_TOTALS
                else None
            )
        counts = (
            rows_after - match_metrics["added"],
            match_metrics["known"],
            match_metrics["added"],
            rows_after,
        )
        self.audits.append((target.name, *counts, total))

    def _merged(self, parent: Table) -> DataFrame:
        return self._layer.read(parent, self._layer.parts(parent) + self.additions)

    def _parent_ids(self, fk: Field, is_stored: bool) -> DataFrame:
        id_map = self._id_maps[fk.parent].filter(F.col("is_stored") == is_stored)
        return id_map.selectExpr(f"id AS {fk.name}", "merged_id")

    def _screened(self, target: Table) -> DataFrame:
        """Return export rows with foreign keys remapped to merged ids and a `reason` on rows that cannot be merged."""
        df = flag_rows(self._sent.read(target), F.lit(None).cast("string"))
        if check_column := VERIFICATION_COLUMNS.get(target):
            stored_df = self._layer.read(target).selectExpr(
                target.id_column, f"{check_column} AS _proof"
            )
            conflict = F.when(
                F.col(check_column) != F.col("_proof"),
                f"{target.id_column} is stored with another {check_column}",
            )
            df = flag_rows(df.join(stored_df, target.id_column, "left"), conflict).drop(
                "_proof"
            )
        for fk in _get_foreign_keys(target):
            fk_column = fk.name
            orphan_reason = F.when(
                F.isnotnull(fk_column) & F.isnull("merged_id"),
                f"{fk_column} refers to a rejected row",
            )
            df = flag_rows(
                df.join(self._parent_ids(fk, is_stored=False), fk_column, "left"),
                orphan_reason,
            )
            df = df.withColumn(fk_column, F.coalesce("merged_id", fk_column)).drop(
                "merged_id"
            )
        return df

    def _candidates(self, target: Table) -> DataFrame:
        """Return stored rows that could match a natural key in the export, with foreign keys remapped to merged ids.

        Rows from other dates and child rows outside the matched parent id range are filtered out before any shuffle.
        """
        df = self._layer.read(target)
        natural_key = NATURAL_KEYS[target]
        if time_column := next(
            (f.name for f in target.fields if f.type == TIME and f.name in natural_key),
            None,
        ):
            # Safe to broadcast: there is at most one row per calendar day.
            export_dates = F.broadcast(
                self._sent.read(target)
                .select(F.to_date(time_column).alias("_day"))
                .distinct()
            )
            df = df.join(
                export_dates, F.to_date(time_column) == F.col("_day"), "left_semi"
            )
        for fk in _get_foreign_keys(target):
            fk_column = fk.name
            parent_metrics = self._found[fk.parent]
            if fk_column == "driver_id":
                # This is the only foreign key that can be null in an export. A null matches an orphaned stored key.
                employee_ids = self._merged(t.EMPLOYEES).selectExpr(
                    f"employee_id AS {fk_column}", "employee_id AS merged_id"
                )
                df = df.join(employee_ids, fk_column, "left")
            elif fk_column in natural_key and fk.parent not in VERIFICATION_COLUMNS:
                df = df.filter(
                    F.col(fk_column).between(
                        parent_metrics["lowest"], parent_metrics["highest"]
                    )
                )
                df = df.join(self._parent_ids(fk, is_stored=True), fk_column)
            else:
                continue
            df = df.withColumn(fk_column, F.col("merged_id")).drop("merged_id")
        return df

    def _id_map(self, target: Table, export_df: DataFrame) -> DataFrame:
        """Map each export or stored `id` whose natural key appears in the export to its `merged_id`.

        If the key already exists (`is_known`), this is the lowest stored id. Otherwise it is derived from `chosen_id`,
        the lowest export id. Leaf tables are never referenced, so their mapping contains only the chosen rows.
        """
        stored_df = self._candidates(target).withColumn("is_stored", F.lit(True))
        df = export_df.withColumn("is_stored", F.lit(False)).unionByName(stored_df)
        if target is t.ORDER_TASKS:
            df = df.join(
                self._merged(t.REPAIR_TASKS).selectExpr("task_id", "name AS task_name"),
                "task_id",
            )
        df = df.withColumns(
            {"identity": F.struct(*NATURAL_KEYS[target]), "id": F.col(target.id_column)}
        )
        min_ids = F.expr("min(IF(is_stored, id, NULL)) AS known_id"), F.expr(
            "min(IF(is_stored, NULL, id)) AS chosen_id"
        )
        keys_df = df.groupBy("identity").agg(*min_ids).filter("chosen_id IS NOT NULL")
        if any(
            fk.parent is target
            for child in NATURAL_KEYS
            for fk in _get_foreign_keys(child)
        ):
            mapping_df = df.join(splittable(keys_df), "identity")
        else:
            mapping_df = keys_df.selectExpr(
                "*", "false AS is_stored", "chosen_id AS id"
            )
        offset = (
            0
            if target in VERIFICATION_COLUMNS
            else max(0, self._highest_ids[target.name] or 0)
        )
        merged_id = f"coalesce(known_id, chosen_id + {offset}) AS merged_id"
        return mapping_df.selectExpr(
            "is_stored",
            "id",
            "chosen_id",
            "known_id IS NOT NULL AS is_known",
            merged_id,
        )


def _summarise_tables(layer: Layer) -> dict[str, Row]:
    """Return each stored table's `row_count`, `control_total` and the maximum of each id and foreign key column.

    Each maximum is named after the table that owns the id. Each table is scanned once, and empty tables are omitted.
    """
    dfs = []
    for table_def in NATURAL_KEYS:
        id_columns = [
            (table_def, table_def.id_column),
            *((fk.parent, fk.name) for fk in _get_foreign_keys(table_def)),
        ]
        base_exprs = (
            f"'{table_def.name}' AS name",
            f"{CONTROL_TOTALS.get(table_def, 'NULL')} AS amount",
        )
        dfs.append(
            layer.read(table_def).selectExpr(
                *base_exprs,
                *(f"{column} AS {owner.name}" for owner, column in id_columns),
            )
        )
    combined_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    max_ids = (F.max(owner.name).alias(owner.name) for owner in NATURAL_KEYS)
    summaries = combined_df.groupBy("name").agg(
        F.count("*").alias("row_count"), control_total("amount"), *max_ids
    )
    return {summary.name: summary for summary in summaries.collect()}


def _highest_ids(summaries: dict[str, Row]) -> dict[str, int | None]:
    """Return each table's maximum id, including orphaned foreign keys so a new row never takes a missing parent's id."""
    ids_by_table = {
        owner.name: [summary[owner.name] for summary in summaries.values()]
        for owner in NATURAL_KEYS
    }
    return {
        name: max((value for value in ids if value is not None), default=None)
        for name, ids in ids_by_table.items()
    }
