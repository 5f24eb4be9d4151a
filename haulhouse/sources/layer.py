"""Write-audit-publish for safely updating plain Parquet tables.

Rows are always staged in a new directory. They become part of a table only when the layer's next manifest, a small
versioned JSON file, references that directory. As a result, readers never see partial writes, a merge can read the
table it replaces, and rows are committed atomically with their progress marker.

A rebuild first unpublishes the tables whose ids it will replace. Reading them raises until they are published again.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from os import PathLike
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from haulhouse.sources.files import WRITE_OPTIONS, Folder
from haulhouse.sources.schema import Table, create_local_df
from haulhouse.sources.scratch import new_scratch_path

MANIFESTS_DIR = "_manifests"
PART_COLUMN = "part"

WarehouseDir = str | PathLike | None


class TableNotReadyError(FileNotFoundError):
    """Raised when a table's loads have not completed, either initially or since it was unpublished."""


class TablePart(NamedTuple):
    """One data directory of a table. `name` is the load name or partition value."""

    table: str
    name: str
    directory: str


class Layer:
    """A single-writer directory of tables. Reads use the snapshot from opening or this instance's last `publish`."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse_dir: WarehouseDir,
        name: str,
        grace_seconds: float = 6 * 3600,
    ) -> None:
        """Open `<warehouse_dir>/<name>`, or a new scratch directory if no warehouse is given.

        Parts that this writer wrote and later replaced are retained for `grace_seconds` so that readers can finish.
        """
        self.spark = spark
        self.folder = Folder(
            spark, f"{warehouse_dir or new_scratch_path(spark, 'warehouse')}/{name}"
        )
        self.marks: dict[str, Any] = {}
        self._parts: list[TablePart] = []
        self.version = 0
        self._grace_seconds = grace_seconds
        self._replaced: deque[tuple[float, str]] = deque()
        self._lock = Lock()
        manifests = [
            file for file in self.folder.list(MANIFESTS_DIR) if file.endswith(".json")
        ]
        if manifests:
            manifest = json.loads(
                self.folder.read_text(f"{MANIFESTS_DIR}/{manifests[-1]}")
            )
            self.version = manifest["version"]
            self.marks = manifest["marks"]
            self._parts = [TablePart(**part) for part in manifest["parts"]]

    def parts(self, *tables: Table) -> list[TablePart]:
        """Return the published parts of the given tables, or of all tables if none are given."""
        names = {table.name for table in tables}
        return [part for part in self._parts if not names or part.table in names]

    def read(self, table: Table, parts: Iterable[TablePart] | None = None) -> DataFrame:
        """Read a table's published parts, or the given parts. A table without parts is empty.

        The optional `loads` marker maps each load to its target table. That table is not ready until all its loads
        have published a part, even if it is only their audit row.
        """
        required_loads = {
            load
            for load, target in self.marks.get("loads", {}).items()
            if target == table.name
        }
        if parts is None and required_loads.difference(
            part.name for part in self._parts
        ):
            raise TableNotReadyError(
                f"{self.folder.path} holds no finished {table.name} table"
            )
        selected_parts = self._parts if parts is None else parts
        paths = [
            self.folder.path_of(part.directory)
            for part in selected_parts
            if part.table == table.name
        ]
        if not paths:
            return create_local_df(self.spark, [], table.ddl)
        return self.spark.read.load(
            paths, format=table.format, schema=table.ddl
        ).selectExpr(*table.columns)

    def location(self, part: TablePart) -> str:
        """Return the fully qualified URI of a part, for external readers."""
        return f"{self.folder.uri()}/{part.directory}"

    def new_part(self, table: Table, name: str = "all") -> TablePart:
        """Allocate a new part without writing its directory."""
        return TablePart(table.name, name, self.folder.fresh_name(f"{table.name}/"))

    def stage(
        self,
        table: Table,
        df: DataFrame,
        name: str = "all",
        partition_by: Sequence[str] = (),
    ) -> TablePart:
        """Write `df` as a single unpublished part.

        If this is the table's only part, it may be partitioned by `partition_by` to enable partition pruning.
        """
        part = self.new_part(table, name)
        # An empty partitioned write produces only the marker file, and object stores do not keep empty directories.
        options = {"partitionBy": list(partition_by)} if partition_by else WRITE_OPTIONS
        df.write.save(
            self.folder.path_of(part.directory), format=table.format, **options
        )
        return part

    def stage_by(
        self, table: Table, df: DataFrame, partition: Column, gather: bool = False
    ) -> list[TablePart]:
        """Stage one part per value of an integer or boolean expression, in a single pass.

        By default every task writes a file to every part. `gather` adds a shuffle to produce full-sized files.
        """
        directory = self.folder.fresh_name(f"{table.name}/")
        with_part_df = df.withColumn(PART_COLUMN, partition)
        writer = (
            with_part_df.hint("rebalance", PART_COLUMN) if gather else with_part_df
        ).write.partitionBy(PART_COLUMN)
        writer.save(
            self.folder.path_of(directory), format=table.format, **WRITE_OPTIONS
        )
        subdirs = self.folder.list(directory)
        if not subdirs:
            self.folder.remove_own(directory)
        return [
            TablePart(table.name, subdir.partition("=")[2], f"{directory}/{subdir}")
            for subdir in subdirs
        ]

    def stage_record(
        self, table: Table, name: str, record: Mapping[str, Any]
    ) -> TablePart:
        """Stage a single row of a JSON table without the overhead of a Spark job."""
        directory = self.folder.fresh_name(f"{table.name}/")
        self.folder.create_text(f"{directory}/record.json", json.dumps(record))
        return TablePart(table.name, name, directory)

    def publish(
        self,
        add: Iterable[TablePart] = (),
        drop: Iterable[TablePart] = (),
        **marks: Any,
    ) -> None:
        """Atomically publish the `add` parts, unpublish the `drop` parts and update the progress markers."""
        with self._lock:
            dropped = set(drop)
            parts = [part for part in self._parts if part not in dropped] + list(add)
            version, marks = self.version + 1, {**self.marks, **marks}
            manifest = {
                "version": version,
                "marks": marks,
                "parts": [part._asdict() for part in parts],
            }
            self.folder.create_text(
                _manifest_path(version), json.dumps(manifest, indent=1)
            )
            self.version, self.marks, self._parts = version, marks, parts
            self._retire(
                [_manifest_path(version - 1), *(part.directory for part in dropped)]
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the published result."""
        self.publish([self.stage(table, table.conform(df))], self.parts(table))
        return self.read(table)

    def discard(self, parts: Iterable[TablePart]) -> None:
        """Delete unpublished parts that this writer staged. Files from earlier runs are never deleted."""
        for part in parts:
            self.folder.remove_own(part.directory)

    def mark_served(self) -> None:
        """Record that a catalog references the published parts. `leftovers` excludes them until the next call."""
        self.publish(served=[part.directory for part in self._parts])

    def leftovers(self) -> list[str]:
        """List orphaned directories from superseded or interrupted runs, for a retention job to delete."""
        in_use = {
            *(part.directory for part in self._parts),
            *self.marks.get("served", ()),
        }
        in_use_parents = {directory.rpartition("/")[0] for directory in in_use}

        def find_orphans(directory: str) -> Iterator[str]:
            for child in (
                f"{directory}/{name}" for name in self.folder.list(directory)
            ):
                if child in in_use_parents:
                    yield from find_orphans(child)
                elif child not in in_use:
                    yield self.folder.path_of(child)

        return [path for table in self.folder.list() for path in find_orphans(table)]

    def _retire(self, paths: Iterable[str]) -> None:
        """Queue replaced paths and delete this writer's expired ones, to limit a long-running writer's storage use."""
        now = time.monotonic()
        self._replaced.extend((now, path) for path in paths)
        while self._replaced and now - self._replaced[0][0] >= self._grace_seconds:
            self.folder.remove_own(self._replaced.popleft()[1])


def _manifest_path(version: int) -> str:
    return f"{MANIFESTS_DIR}/{version:010d}.json"
