"""Register stored tables in a Spark catalog database so that any client can query them by name."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.text import sql_literal
from haulhouse.sources.files import Folder
from haulhouse.sources.layer import Layer
from haulhouse.sources.schema import Table

DEFAULT_DATABASE = "haulhouse"

# Plain file formats, where a table's contents are exactly the rows in its data files.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class NameTaken(ValueError):
    """Raised when publishing would overwrite a view or managed table with the same name."""


class TableLayout(NamedTuple):
    """Partitioning and bucketing spec. Each `partition_by` directory has `buckets` sorted buckets on `bucket_by`."""

    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 0

    @property
    def clauses(self) -> str:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        bucket_clause = f"CLUSTERED BY ({self.bucket_by}) SORTED BY ({self.bucket_by}) INTO {self.buckets} BUCKETS"
        return (
            f"{partition_clause} {bucket_clause}" if self.buckets else partition_clause
        )


class ExternalTable(NamedTuple):
    """An external Parquet table stored at `location`. `additions` lists directories with additional partitions."""

    table: Table
    location: str
    layout: TableLayout = TableLayout()
    additions: Sequence[str] = ()


class Database:
    """A database with an optionally catalog-qualified `name`. Registers external tables, so no files are deleted."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self._quoted = name if "`" in name else re.sub(r"[^.]+", r"`\g<0>`", name)

    @staticmethod
    def for_job(spark: SparkSession, name: str | None, is_trial: bool) -> Database:
        """Return the named database, or the default if no name is given.

        Trial runs write temporary files, so they default to a unique database to avoid replacing existing tables.
        """
        return Database(
            spark,
            name
            or (
                f"{DEFAULT_DATABASE}_trial_{uuid4().hex}"
                if is_trial
                else DEFAULT_DATABASE
            ),
        )

    def as_client(self) -> Database:
        """Return this database in a new session that shares the catalog but no session state."""
        return Database(self.spark.newSession(), self.name)

    def qualified(self, name: str) -> str:
        return f"{self._quoted}.`{name}`"

    def read(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def is_plain_files(self, name: str) -> bool:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        return any(
            row.col_name == "Provider" and row.data_type.lower() in _FILE_FORMATS
            for row in details
        )

    def create(self, location: str) -> None:
        """Create the database if it does not exist. Managed tables created by others are stored under `location`."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._quoted} LOCATION {sql_literal(location)}"
        )

    def define_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def define_function(self, name: str, definition: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE FUNCTION {self.qualified(name)} {definition}"
        )

    def write(self, rows: DataFrame, location: str, layout: TableLayout) -> None:
        """Write new files with the given layout. Uses a staging table because bucketing requires `saveAsTable`."""
        if layout.buckets:
            # Rebalance to avoid one file per task per bucket. Unlike repartition, this also splits large buckets.
            bucketed_df = rows.withColumn(
                "_bucket", F.pmod(F.hash(layout.bucket_by), F.lit(layout.buckets))
            )
            writer = (
                bucketed_df.hint("rebalance", *layout.partition_by, "_bucket")
                .drop("_bucket")
                .write
            )
            writer = writer.bucketBy(layout.buckets, layout.bucket_by).sortBy(
                layout.bucket_by
            )
        else:
            writer = (
                rows.hint("rebalance", *layout.partition_by)
                if layout.partition_by
                else rows
            ).write
        with self._spare_name() as staging_name:
            writer.saveAsTable(
                staging_name,
                "parquet",
                partitionBy=list(layout.partition_by) or None,
                path=location,
            )

    def register(self, tables: Sequence[ExternalTable], *layers: Layer) -> None:
        """Register tables stored in `layers` in the catalog, replacing external tables with the same names.

        Each table is first created with all its partitions under a staging name, and renamed only once all are ready.
        Readers never see a table with both old and new partitions, and a failure before the swap changes nothing.
        """
        names = [self.qualified(external_table.table.name) for external_table in tables]
        for name in filter(self.spark.catalog.tableExists, names):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise NameTaken(
                    f"{name} is not an external table, so it is not replaced"
                )
        with ExitStack() as stack:
            staging_names = [stack.enter_context(self._spare_name()) for _ in tables]
            for staging_name, (table, location, layout, extra_locations) in zip(
                staging_names, tables
            ):
                storage_clauses = f"{layout.clauses} LOCATION {sql_literal(location)}"
                self.spark.sql(
                    f"CREATE TABLE {staging_name} ({table.ddl}) USING parquet {storage_clauses}"
                )
                if layout.partition_by:
                    self.spark.catalog.recoverPartitions(staging_name)
                for extra_location in extra_locations:
                    self._attach_partitions(
                        staging_name, Folder(self.spark, extra_location), layout
                    )
            for staging_name, name in zip(staging_names, names):
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
        for layer in layers:
            layer.mark_served()

    def _attach_partitions(
        self, name: str, folder: Folder, layout: TableLayout
    ) -> None:
        """Add the partitions under `folder` to a table without moving their files."""

        def to_partition_spec(directory: str) -> str:
            column, _, value = directory.partition("=")
            return f"{column} = {'NULL' if value == _NULL_PARTITION else sql_literal(unquote(value))}"

        def build_partition_clause(path: list[str]) -> str:
            location = sql_literal(folder.path_of("/".join(path)))
            return f"PARTITION ({', '.join(map(to_partition_spec, path))}) LOCATION {location}"

        paths = [[]]
        for _ in layout.partition_by:
            paths = [
                [*path, child]
                for path in paths
                for child in folder.list("/".join(path))
            ]
        if paths:
            self.spark.sql(
                f"ALTER TABLE {name} ADD {' '.join(map(build_partition_clause, paths))}"
            )

    @contextmanager
    def _spare_name(self) -> Iterator[str]:
        name = self.qualified(f"unpublished_{uuid4().hex}")
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
