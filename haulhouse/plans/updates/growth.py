"""Detect whether changes to a stored result's inputs are append-only, and identify the new rows.

A table's digest is the XOR of its row hashes, and therefore of its file digests. File digests are cached between runs,
and files with an unchanged path, size and modification time are skipped. An append or a compaction only requires
reading the new files, and a compacted table is reported as unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.sketches import fingerprint
from haulhouse.functions.text import sql_literal
from haulhouse.sources.files import FILE_COLUMNS
from haulhouse.sources.fleet import OPERATIONAL_TABLES, Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.schema import Field, Table, create_local_df, optional, table

INPUT_CHANGES = "input_changes"

# A file's old and new rows get one record each. `highest` holds the maximum of the id column and of each foreign key.
# A table that is not file-backed is treated as a single file with a null path and is read on every run.
FILE_DIGESTS = table(
    "file_digests",
    Field("name", "string"),
    optional("path", "string"),
    optional("length", "bigint"),
    optional("modified", "bigint"),
    Field("highest", "map<string,bigint>"),
    Field("row_count", "bigint"),
    Field("digest", "bigint"),
    Field("just_read", "boolean"),
    key_width=0,
)
_FILE_KEY = ["name", *FILE_COLUMNS]


class InputChanges:
    """Compares input tables with the high-water marks (maximum ids) and digests recorded in a layer.

    `only_appended` is true if all rows up to the high-water marks are unchanged, as are the parameters (`terms`) used
    to compute the result. Only then can new rows be identified by id. Publish `marks` with the updated result.
    """

    def __init__(
        self, fleet: Fleet, layer: Layer, tables: Sequence[Table], terms: str = ""
    ) -> None:
        self._fleet = fleet
        self._highest_ids = layer.marks.get("highest_ids", {})
        self._noted = layer.marks.get("digests", {})
        # File digests stay valid even if the update fails, so publish them immediately to a separate layer.
        warehouse_dir, _, layer_name = layer.folder.path.rpartition("/")
        self._files = self._digest_files(
            Layer(layer.spark, warehouse_dir, f"{layer_name}_files"), tables
        )
        self._found = self._add_up(tables)
        terms_unchanged = terms == layer.marks.get("terms")
        self.only_appended = terms_unchanged and all(
            self.state(table) in ("unchanged", "appended") for table in tables
        )
        self.marks = {
            "highest_ids": {
                name: summary.highest_id for name, summary in self._found.items()
            },
            "digests": {
                name: summary.all_rows for name, summary in self._found.items()
            },
            "terms": terms,
        }

    def state(self, table: Table) -> str:
        """Return 'new' if the table has no recorded digest, otherwise 'unchanged', 'appended' or 'changed'."""
        if table.name not in self._noted:
            return "new"
        if self._found[table.name].old_rows != self._noted[table.name]:
            return "changed"
        return "appended" if self.has_grown(table) else "unchanged"

    def counts(self, table: Table) -> tuple[int, int, int]:
        """Return the table's counts of total rows, rows with a new id and rows scanned."""
        summary = self._found[table.name]
        return (
            summary.all_rows[0],
            summary.all_rows[0] - summary.old_rows[0],
            summary.rows_read,
        )

    def has_grown(self, table: Table) -> bool:
        return self._found[table.name].all_rows != self._found[table.name].old_rows

    def is_new(self, table: Table, id_value: Column | None = None) -> Column:
        """Return a predicate for `id_value` (by default the id column) being above the table's high-water mark."""
        high_water_mark = self._highest_ids.get(table.name)
        id_value = F.col(table.id_column) if id_value is None else id_value
        return (
            id_value.isNotNull()
            if high_water_mark is None
            else id_value > high_water_mark
        )

    def new_rows(self, table: Table) -> DataFrame:
        return self._with_new_id(table, {table.id_column: table})

    def with_new_parent(self, table: Table) -> DataFrame:
        """Return rows with a foreign key to a new row in any of the tracked tables."""
        foreign_keys = (fk for fk in table.links if fk.parent.name in self._found)
        return self._with_new_id(table, {fk.name: fk.parent for fk in foreign_keys})

    def _with_new_id(self, table: Table, id_owners: dict[str, Table]) -> DataFrame:
        """Return rows where any given column holds a new id of its owning table, reading only files with such ids."""
        df = self._fleet.read(table)
        appended_owners = [
            pair for pair in id_owners.items() if self.has_grown(pair[1])
        ]
        if not appended_owners:
            return df.limit(0)
        if self._fleet.files(table) is not None:
            has_new_id = reduce(
                or_,
                (
                    self.is_new(owner, F.col("highest")[column])
                    for column, owner in appended_owners
                ),
            )
            files = self._files.filter((F.col("name") == table.name) & has_new_id)
            df = _filter_by_file_path(
                df, [path for (path,) in files.select("path").collect()]
            )
        return df.filter(
            reduce(
                or_,
                (
                    self.is_new(owner, F.col(column))
                    for column, owner in appended_owners
                ),
            )
        )

    def _digest_files(self, cache: Layer, tables: Sequence[Table]) -> DataFrame:
        """Store and return the digests of the tables' current files. Only paths are collected to the driver."""
        cached_df = cache.read(FILE_DIGESTS)
        listings = {table: self._fleet.files(table) for table in tables}
        listing_dfs = (
            files.select(F.lit(table.name), "*")
            for table, files in listings.items()
            if files is not None
        )
        current_files = reduce(
            DataFrame.union, listing_dfs, cached_df.select(_FILE_KEY).limit(0)
        )
        cache_misses = (
            current_files.join(cached_df, _FILE_KEY, "left_anti")
            .select("name", "path")
            .collect()
            if cache.version
            else None
        )
        digests = [
            cached_df.join(current_files, _FILE_KEY, "left_semi").withColumn(
                "just_read", F.lit(False)
            )
        ]
        for table_def, files in listings.items():
            df = self._fleet.read(table_def)
            if files is not None and cache_misses is not None:
                df = _filter_by_file_path(
                    df, [path for name, path in cache_misses if name == table_def.name]
                )
            digests.append(self._digested(df, table_def, by_file=files is not None))
        return cache.replace(
            FILE_DIGESTS, reduce(DataFrame.union, map(FILE_DIGESTS.conform, digests))
        )

    def _digested(self, df: DataFrame, table: Table, by_file: bool) -> DataFrame:
        file_columns = [
            F.expr(expr if by_file else "NULL").alias(name)
            for name, expr in FILE_COLUMNS.items()
        ]
        max_id_entries = ", ".join(
            f"'{field.name}', max({field.name})"
            for field in (table.fields[0], *table.links)
        )
        return df.groupBy(*file_columns, self.is_new(table).alias("is_new")).agg(
            F.lit(table.name).alias("name"),
            F.expr(f"map({max_id_entries}) AS highest"),
            F.count("*").alias("row_count"),
            F.bit_xor(fingerprint(table.columns)).alias("digest"),
            F.lit(True).alias("just_read"),
        )

    def _add_up(self, tables: Sequence[Table]) -> dict[str, Row]:
        def aggregate_digests(condition: Column) -> Column:
            row_count, digest = (
                F.when(condition, F.col(name)).otherwise(0)
                for name in ("row_count", "digest")
            )
            return F.array(F.sum(row_count), F.bit_xor(digest))

        highest_id = F.coalesce(
            *(
                F.when(F.col("name") == t.name, F.col("highest")[t.id_column])
                for t in tables
            )
        )
        is_old = reduce(
            or_,
            ((F.col("name") == t.name) & ~self.is_new(t, highest_id) for t in tables),
        )
        summaries = self._files.groupBy("name").agg(
            F.max(highest_id).alias("highest_id"),
            aggregate_digests(is_old).alias("old_rows"),
            aggregate_digests(F.lit(True)).alias("all_rows"),
            F.expr("sum(IF(just_read, row_count, 0)) AS rows_read"),
        )
        empty_summary = Row(
            highest_id=None, old_rows=[0, 0], all_rows=[0, 0], rows_read=0
        )
        return {table_def.name: empty_summary for table_def in tables} | {
            row.name: row for row in summaries.collect()
        }


def _filter_by_file_path(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Keep rows from the given files. Spark pushes the filter down to the file listing and skips all other files."""
    return df.filter(
        f"{FILE_COLUMNS['path']} IN ({', '.join(map(sql_literal, paths))})"
        if paths
        else "false"
    )


def detect_input_changes(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Report how each operational table has changed since the last call, to determine whether a full refresh is needed.

    `state` is 'new' on the first run, then 'unchanged', 'appended' (only rows with higher ids were added) or 'changed'.
    `new_rows` counts rows above the previous high-water mark, and `rows_read` counts rows in the files scanned.
    """
    layer = Layer(spark, warehouse_dir, INPUT_CHANGES)
    changes = InputChanges(Fleet.open(spark, source), layer, OPERATIONAL_TABLES)
    layer.publish(**changes.marks)
    states = [
        (table_def.name, changes.state(table_def), *changes.counts(table_def))
        for table_def in OPERATIONAL_TABLES
    ]
    schema = "table_name string, state string, row_count bigint, new_rows bigint, rows_read bigint"
    return create_local_df(spark, states, schema)
