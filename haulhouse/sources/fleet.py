"""The input tables: the wide export and the eleven operational tables that feed the star schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import MONEY_TYPE
from haulhouse.functions.periods import period_of
from haulhouse.functions.sketches import fingerprint
from haulhouse.sources.database import Database
from haulhouse.sources.files import (
    Folder,
    list_files,
    list_input_files,
    fingerprint_files,
)
from haulhouse.sources.master import MASTER
from haulhouse.sources.schema import (
    CODE_LENGTH,
    LONG_NUMBER,
    TIME,
    Field,
    Table,
    foreign_key,
    optional,
    table,
    text,
)

DataDir = str | PathLike

TRUCK_MODELS = table(
    "truck_models",
    Field("model_id", "bigint"),
    text("name"),
    Field("tank_capacity", "int"),
    Field("load_capacity", "int"),
    Field("max_speed", "int"),
    text("brand", required=False),
)
TRUCKS = table(
    "trucks",
    Field("truck_id", "bigint"),
    text("chassis_no"),
    text("engine_no"),
    Field("registered_at", TIME),
    text("plate"),
    foreign_key("model_id", TRUCK_MODELS),
)
EMPLOYEES = table(
    "employees",
    Field("employee_id", "bigint"),
    text("first_name"),
    text("last_name"),
    Field("national_id", LONG_NUMBER),
    text("address"),
    Field("phone", "int"),
    text("email"),
    Field("born_at", TIME),
    Field("hourly_rate", MONEY_TYPE),
    text("employee_type", required=False),
)
ROUTES = table(
    "routes",
    Field("route_id", "bigint"),
    text("origin_city"),
    text("destination_city"),
    Field("price", MONEY_TYPE),
    Field("km", "int"),
)
WORKSHOPS = table(
    "workshops",
    Field("workshop_id", "bigint"),
    text("name"),
    text("city"),
    text("email"),
    Field("phone", LONG_NUMBER),
    text("address"),
)
REPAIR_TASKS = table(
    "repair_tasks",
    Field("task_id", "bigint"),
    text("name"),
    Field("estimated_days", "int"),
    text("task_type", required=False),
)
TASK_MATERIALS = table(
    "task_materials",
    Field("task_material_id", "bigint"),
    optional("quantity", "int"),
    optional("material_id", "bigint"),
    foreign_key("task_id", REPAIR_TASKS),
    optional("material_price", MONEY_TYPE),
)
TRIPS = table(
    "trips",
    Field("trip_id", "bigint"),
    Field("started_at", TIME),
    Field("ended_at", TIME),
    Field("fuel_used", "int"),
    Field("route_price", MONEY_TYPE),
    foreign_key("driver_id", EMPLOYEES),
    foreign_key("route_id", ROUTES),
    foreign_key("truck_id", TRUCKS),
)
TRIP_PACKAGES = table(
    "trip_packages",
    Field("trip_package_id", "bigint"),
    Field("quantity", "int"),
    Field("unit_price", MONEY_TYPE),
    text("package_type", required=False),
    foreign_key("trip_id", TRIPS),
)
WORK_ORDERS = table(
    "work_orders",
    Field("order_id", "bigint"),
    Field("ordered_at", TIME),
    foreign_key("truck_id", TRUCKS),
    foreign_key("workshop_id", WORKSHOPS),
    text("status", required=False),
)
ORDER_TASKS = table(
    "order_tasks",
    Field("order_task_id", "bigint"),
    Field("planned_at", TIME),
    Field("started_at", TIME),
    Field("ended_at", TIME),
    foreign_key("order_id", WORK_ORDERS),
    foreign_key("task_id", REPAIR_TASKS),
    foreign_key("mechanic_id", EMPLOYEES),
)

# Lookup table for `task_materials.material_id`. It is optional and only read when merging an export.
MATERIALS = table(
    "materials",
    Field("material_id", "bigint"),
    text("code", CODE_LENGTH),
    text("name"),
    Field("price", MONEY_TYPE),
)

OPERATIONAL_TABLES = (
    TRUCK_MODELS,
    TRUCKS,
    EMPLOYEES,
    ROUTES,
    WORKSHOPS,
    REPAIR_TASKS,
    TASK_MATERIALS,
    TRIPS,
    TRIP_PACKAGES,
    WORK_ORDERS,
    ORDER_TASKS,
)

# Optional partition column for trips and order tasks in a catalog: the id of the period in which they end.
END_PERIOD = optional("end_period_id", "bigint")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has a different type."""


def table_path(data_dir: DataDir, table_def: Table) -> str:
    """Return the table's path, `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return f"{data_dir}/{table_def.name}.parquet"


def _table_property(table_def: Table) -> property:
    return property(
        lambda fleet: fleet.read(table_def), doc=f"The `{table_def.name}` table."
    )


class Fleet:
    """The input tables, loaded lazily so that a job only requires the ones it reads.

    `read` returns the DataFrame for a table definition. `stamp`, `files` and `dated` are optional fast paths for the
    methods of the same names, and return None when no fast path is available.
    """

    master = _table_property(MASTER)
    truck_models = _table_property(TRUCK_MODELS)
    trucks = _table_property(TRUCKS)
    employees = _table_property(EMPLOYEES)
    routes = _table_property(ROUTES)
    workshops = _table_property(WORKSHOPS)
    repair_tasks = _table_property(REPAIR_TASKS)
    task_materials = _table_property(TASK_MATERIALS)
    trips = _table_property(TRIPS)
    trip_packages = _table_property(TRIP_PACKAGES)
    work_orders = _table_property(WORK_ORDERS)
    order_tasks = _table_property(ORDER_TASKS)

    def __init__(
        self,
        read: Callable[[Table], DataFrame],
        stamp: Callable[[Table], str | None] = lambda table_def: None,
        files: Callable[[Table], DataFrame | None] = lambda table_def: None,
        dated: Callable[[Table], DataFrame | None] = lambda table_def: None,
    ) -> None:
        self.read = cache(read)
        self._stamp = cache(
            lambda table_def: stamp(table_def) or self._computed_stamp(table_def)
        )
        self._files = cache(files)
        self._dated = dated

    @staticmethod
    def open(spark: SparkSession, source: FleetSource) -> Fleet:
        """Open a directory of Parquet tables. A `Fleet` is returned unchanged, so jobs can accept either."""
        return (
            source if isinstance(source, Fleet) else _ParquetFleetTables(spark, source)
        )

    @staticmethod
    def from_catalog(spark: SparkSession, database: str) -> Fleet:
        """Open the tables or views of a catalog database in their current state, not as cached by the session."""
        catalog = Database(spark, database)
        read_table = cache(lambda table_def: catalog.read(table_def.name))

        def list_table_files(table_def: Table) -> DataFrame | None:
            return (
                list_input_files(read_table(table_def))
                if catalog.is_plain_files(table_def.name)
                else None
            )

        def read_with_period(table_def: Table) -> DataFrame | None:
            df = read_table(table_def)
            period_col = END_PERIOD.name
            return (
                df.selectExpr(*table_def.columns, f"{period_col} AS period_id")
                if period_col in df.columns
                else None
            )

        return Fleet(
            lambda table_def: read_table(table_def).select(table_def.columns),
            files=list_table_files,
            dated=read_with_period,
        )

    def replacing(self, **overrides: DataFrame) -> Fleet:
        """Return a copy with the named tables replaced by the given DataFrames."""
        override_tables = Fleet(lambda table_def: overrides[table_def.name])

        def delegate(method: Callable) -> Callable:
            return lambda table_def: method(
                override_tables if table_def.name in overrides else self, table_def
            )

        read = delegate(lambda fleet, table_def: fleet.read(table_def))
        return Fleet(
            read, delegate(Fleet.stamp), delegate(Fleet.files), delegate(Fleet.dated)
        )

    def verify(self, table_def: Table) -> None:
        """Raise on a schema mismatch. Reading with the declared schema would fill a missing column with nulls."""
        actual_types = {
            name.lower(): dtype for name, dtype in self._as_stored(table_def).dtypes
        }
        mismatches = [
            f"{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
            for field in table_def.fields
            if actual_types.get(field.name) != field.type
        ]
        if mismatches:
            raise SchemaMismatch(f"{table_def.name}: {'; '.join(mismatches)}")

    def stamp(self, table_def: Table) -> str:
        """Open a table and return a fingerprint that identifies its current version.

        File-based tables are fingerprinted by file path, size and timestamp. Others, such as views, need a full scan.
        """
        self.read(table_def)
        return self._stamp(table_def)

    def files(self, table_def: Table) -> DataFrame | None:
        """Return `list_files` for a plain file-based table, otherwise None. Such tables also expose `_metadata`."""
        self.read(table_def)
        return self._files(table_def)

    def dated(self, table_def: Table) -> DataFrame:
        """Return trips or order tasks with their end `period_id`. If partitioned by it, filters prune partitions."""
        partitioned_df = self._dated(table_def)
        return (
            self.read(table_def).withColumn("period_id", period_of("ended_at"))
            if partitioned_df is None
            else partitioned_df
        )

    def has(self, table_def: Table) -> bool:
        try:
            self.read(table_def)
        except (AnalysisException, FileNotFoundError):
            return False
        return True

    def _as_stored(self, table_def: Table) -> DataFrame:
        return self.read(table_def)

    def _computed_stamp(self, table_def: Table) -> str:
        if (files := self.files(table_def)) is not None:
            return fingerprint_files(files)
        # Use a sum rather than XOR so that duplicate rows do not cancel out.
        hash_sum = F.sum(fingerprint(table_def.columns).cast("decimal(28,0)"))
        count, digest = self.read(table_def).agg(F.count("*"), hash_sum).first()
        return f"{count} rows with digest {digest}"


class _ParquetFleetTables(Fleet):
    def __init__(self, spark: SparkSession, data_dir: DataDir) -> None:
        super().__init__(
            lambda table_def: spark.read.schema(table_def.ddl).parquet(
                table_path(data_dir, table_def)
            ),
            lambda table_def: Folder(spark, table_path(data_dir, table_def)).stamp(),
            lambda table_def: list_files(spark, table_path(data_dir, table_def)),
        )
        self._spark = spark
        self._folder = data_dir

    def _as_stored(self, table_def: Table) -> DataFrame:
        return self._spark.read.parquet(table_path(self._folder, table_def))


FleetSource = DataDir | Fleet
