"""The 18 loads that normalise the wide export.

Each load selects the columns it needs and deduplicates them before joining to its parent tables, so a truck
that accounts for a third of the export becomes one row in the truck load. Its trips and orders are still
skewed, so no aggregation follows a lookup join, which lets Spark split skewed partitions across tasks.

Lookups join on partial natural keys: trucks on plate, routes on origin and destination city. Unmatched rows
are dropped, and rows with multiple matches are loaded once per match. `check_lookup_keys` and
`reconcile_package_quantity` measure the impact on a given export.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.rows import stack_rows
from haulhouse.functions.text import strip_numeric_suffix
from haulhouse.operators.constraints import (
    REASON,
    flag_rows,
    flag_invalid_fields,
    flag_duplicate_keys,
    flag_orphans,
)
from haulhouse.operators.skew import with_group_totals
from haulhouse.plans.loading import Load
from haulhouse.plans.normalize import tables as t
from haulhouse.sources import master as m
from haulhouse.sources.layer import Layer
from haulhouse.sources.schema import Field, Table, create_local_df
from haulhouse.sources.scratch import materialize, release

CITIES = ["origin_city", "destination_city"]

# Trips have no id in the export, so these columns form a composite natural key.
TRIP_NATURAL_KEY = {
    **m.TRIP,
    "route_price": m.ROUTE["price"],
    **m.DRIVER_ID,
    **{city: m.ROUTE[city] for city in CITIES},
    **m.PLATE,
}

# Field groups that share one scan because their combined cardinality stays low: a truck has one model, a task has
# few materials, and an export row describes either a trip or a repair, never both.
SHARED_SCANS = {
    "vehicles": (m.TRUCK, m.BRAND, m.MODEL),
    "routes-and-tasks": (m.ROUTE, m.TASK, m.MATERIAL),
    "packages-and-workshops": (
        m.PACKAGE_TYPE,
        m.WORKSHOP,
        {"status": m.ORDER["status"]},
    ),
}


def trim_padding(master: DataFrame) -> DataFrame:
    """Trim trailing spaces from string columns so they compare as under the UTF8_BINARY_RTRIM collation.

    Collated columns would give the same rows, but force a sort aggregate over the whole export instead of a hash aggregate.
    Material names are skipped because they are cleaned separately before comparison.
    """
    string_columns = [
        field.name
        for field in m.MASTER.fields
        if field.type == "string" and field is not m.MATERIAL["name"]
    ]
    return master.selectExpr(
        *(
            f"rtrim({name}) AS {name}" if name in string_columns else name
            for name in m.MASTER.columns
        )
    )


class LoadInputs:
    """Inputs available to a load: the export, its `SHARED_SCANS` and previously published tables."""

    def __init__(
        self,
        master: DataFrame,
        layer: Layer,
        strict: bool,
        ignore_padding: bool,
        share_scans: bool,
    ) -> None:
        self.master = trim_padding(master) if ignore_padding else master
        self.read = layer.read
        self.strict = strict
        self.ignore_padding = ignore_padding
        self._shared_scans = SHARED_SCANS if share_scans else {}
        self._extracts: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in (*SHARED_SCANS, "staff")}

    def distinct(self, *groups: m.FieldGroup, **columns: Field) -> DataFrame:
        return m.select_fields(
            self._rows_with(_export_columns(*groups, columns)), *groups, **columns
        ).distinct()

    def lookup(self, table: Table, *columns: str, **renamed: str) -> DataFrame:
        """Select the id column and the given join keys from a loaded table."""
        aliases = [f"{column} AS {name}" for name, column in renamed.items()]
        return self.read(table).selectExpr(table.id_column, *columns, *aliases)

    def staff(self) -> DataFrame:
        """Return drivers and mechanics, materialised once. They share an id space, so each load needs both roles."""
        return self._extract("staff", lambda: _staff_candidates(self.master))

    def close(self) -> None:
        release(*self._extracts.values())

    def _rows_with(self, required_columns: list[str]) -> DataFrame:
        """Return the deduplicated shared scan that covers the required columns, falling back to the full export."""
        for name, groups in self._shared_scans.items():
            columns = _export_columns(*groups)
            if set(required_columns).issubset(columns):
                return self._extract(name, self.master.select(columns).distinct)
        return self.master

    def _extract(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Materialise the named extract on first use. Concurrent loads block until it is ready, then reuse it."""
        with self._locks[name]:
            if name not in self._extracts:
                self._extracts[name] = materialize(build_df(), name)
            return self._extracts[name]


def _export_columns(*groups: m.FieldGroup) -> list[str]:
    return [field.name for group in groups for field in group.values()]


def _staff_candidates(master: DataFrame) -> DataFrame:
    """Return distinct employee records with counts of valid records and valid driver records per `employee_id`."""
    role_exprs = [
        (*_export_columns(fields), f"'{role}'") for role, fields in m.ROLES.items()
    ]
    employees = (
        master.select(stack_rows(role_exprs, *m.DRIVER, "role"))
        .filter("employee_id IS NOT NULL")
        .distinct()
    )
    is_valid = F.col(REASON).isNull()
    return with_group_totals(
        flag_invalid_fields(employees, t.EMPLOYEE.fields),
        keys=["employee_id"],
        spread=employees.columns,
        claims=(F.sum, is_valid.cast("int")),
        driver_claims=(
            F.sum,
            (is_valid & (F.col("role") == m.DRIVER_TYPE)).cast("int"),
        ),
    )


def _make_label_loader(column: Field) -> Callable[[LoadInputs], DataFrame]:
    return lambda inputs: inputs.distinct(name=column).filter("name IS NOT NULL")


def _employee_types(inputs: LoadInputs) -> DataFrame:
    return create_local_df(
        inputs.master.sparkSession, [(role,) for role in m.ROLES], "name string"
    ).coalesce(1)


def _routes(inputs: LoadInputs) -> DataFrame:
    return inputs.distinct(m.ROUTE).filter(
        "origin_city IS NOT NULL AND destination_city IS NOT NULL"
    )


def _package_types(inputs: LoadInputs) -> DataFrame:
    return inputs.distinct(m.PACKAGE_TYPE).filter("name IS NOT NULL")


def _materials(inputs: LoadInputs) -> DataFrame:
    """Clean, deduplicate and sort materials. Order matters because the materials report breaks ties by id."""
    materials = inputs.distinct(m.MATERIAL).filter("code IS NOT NULL")
    name = strip_numeric_suffix("name")
    return (
        materials.withColumn("name", F.rtrim(name) if inputs.ignore_padding else name)
        .distinct()
        .orderBy(*m.MATERIAL)
    )


def _truck_models(inputs: LoadInputs) -> DataFrame:
    return inputs.distinct(m.MODEL, m.BRAND).join(
        inputs.lookup(t.BRAND, brand="name"), "brand"
    )


def _trucks(inputs: LoadInputs) -> DataFrame:
    """Join trucks to models. The join key omits brand, so a model sold under two brands duplicates its trucks."""
    return inputs.distinct(m.TRUCK, m.MODEL).join(
        inputs.lookup(t.TRUCK_MODEL, *m.MODEL), list(m.MODEL)
    )


def _workshops(inputs: LoadInputs) -> DataFrame:
    return inputs.distinct(m.WORKSHOP).filter("email IS NOT NULL")


def _employees(inputs: LoadInputs, role: str, id_count_column: str) -> DataFrame:
    candidates = inputs.staff().filter(F.col("role") == role)
    flagged = flag_rows(
        candidates, F.when(F.col(id_count_column) > 1, "employee_id is not unique")
    )
    return flagged.drop("claims", "driver_claims").join(
        inputs.lookup(t.EMPLOYEE_TYPE, role="name"), "role"
    )


def _drivers(inputs: LoadInputs) -> DataFrame:
    """Extract drivers. Strict mode loads them first, so an id shared with a mechanic fails only the mechanic load."""
    return _employees(
        inputs, m.DRIVER_TYPE, "driver_claims" if inputs.strict else "claims"
    )


def _mechanics(inputs: LoadInputs) -> DataFrame:
    return _employees(inputs, m.MECHANIC_TYPE, "claims")


def _tasks(inputs: LoadInputs) -> DataFrame:
    tasks = inputs.distinct(m.TASK).filter("task_id IS NOT NULL")
    tasks_with_type = tasks.join(
        inputs.lookup(t.TASK_TYPE, task_type="name"), "task_type"
    )
    return flag_duplicate_keys(
        flag_invalid_fields(tasks_with_type, t.TASK.fields), "task_id"
    )


def _task_materials(inputs: LoadInputs) -> DataFrame:
    """Extract task-material pairs. `quantity` is null because the export doesn't provide it."""
    pairs = inputs.distinct(m.TASK_ID, code=m.MATERIAL["code"]).filter(
        "task_id IS NOT NULL"
    )
    task_materials = pairs.join(inputs.lookup(t.MATERIAL, "code"), "code").withColumn(
        "quantity", F.lit(None).cast("int")
    )
    return flag_orphans(task_materials, "task_id", inputs.lookup(t.TASK))


def _trips(inputs: LoadInputs) -> DataFrame:
    """Extract trips. Fuel is truncated to whole litres only on write, so fractional differences keep trips distinct."""
    trips = inputs.distinct(TRIP_NATURAL_KEY).filter("started_at IS NOT NULL")
    return (
        flag_orphans(trips, "driver_id", inputs.lookup(t.EMPLOYEE))
        .join(inputs.lookup(t.TRUCK, "plate"), "plate")
        .join(inputs.lookup(t.ROUTE, *CITIES), CITIES)
    )


def _trip_packages(inputs: LoadInputs) -> DataFrame:
    """Sum package quantities, including duplicate rows. Each stored trip has one natural key, so pre-aggregating is safe."""
    package_totals = (
        m.select_fields(inputs.master, TRIP_NATURAL_KEY, m.PACKAGE)
        .groupBy(*TRIP_NATURAL_KEY, "package_type", "unit_price")
        .agg(F.sum("quantity").alias("quantity"))
    )
    trips = (
        inputs.read(t.TRIP)
        .join(inputs.lookup(t.TRUCK, "plate"), "truck_id")
        .join(inputs.lookup(t.ROUTE, *CITIES), "route_id")
        .select("trip_id", *TRIP_NATURAL_KEY)
    )
    package_types = inputs.lookup(t.PACKAGE_TYPE, package_type="name")
    return package_totals.join(trips, list(TRIP_NATURAL_KEY)).join(
        package_types, "package_type"
    )


def _work_orders(inputs: LoadInputs) -> DataFrame:
    return (
        inputs.distinct(m.ORDER, m.PLATE, m.WORKSHOP_KEY)
        .filter("ordered_at IS NOT NULL")
        .join(inputs.lookup(t.ORDER_STATUS, status="name"), "status")
        .join(inputs.lookup(t.WORKSHOP, *m.WORKSHOP_KEY), list(m.WORKSHOP_KEY))
        .drop("status", *m.WORKSHOP_KEY)
        .join(inputs.lookup(t.TRUCK, "plate"), "plate")
    )


def _order_tasks(inputs: LoadInputs) -> DataFrame:
    """Extract order tasks, joining orders on time and plate (ignoring workshop) and tasks on name (ignoring code)."""
    orders = inputs.lookup(t.WORK_ORDER, "ordered_at", "truck_id").join(
        inputs.lookup(t.TRUCK, "plate"), "truck_id"
    )
    return (
        inputs.distinct(
            m.EXECUTION,
            m.MECHANIC_ID,
            m.PLATE,
            ordered_at=m.ORDER["ordered_at"],
            task=m.TASK["name"],
        )
        .join(inputs.lookup(t.TASK, task="name"), "task")
        .drop("task")
        .join(inputs.lookup(t.EMPLOYEE).toDF("mechanic_id"), "mechanic_id", "left_semi")
        .join(orders.drop("truck_id"), ["ordered_at", "plate"])
    )


_load = partial(Load, reads=(m.MASTER,))

LOOKUPS = (
    _load("route", t.ROUTE, _routes),
    _load("brand", t.BRAND, _make_label_loader(m.BRAND["brand"])),
    _load("employee_type", t.EMPLOYEE_TYPE, _employee_types),
    _load("package_type", t.PACKAGE_TYPE, _package_types),
    _load("order_status", t.ORDER_STATUS, _make_label_loader(m.ORDER["status"])),
    _load("material", t.MATERIAL, _materials),
    _load("task_type", t.TASK_TYPE, _make_label_loader(m.TASK["task_type"])),
)
ENTITIES = (
    _load("truck_model", t.TRUCK_MODEL, _truck_models, needs=("brand",)),
    _load("truck", t.TRUCK, _trucks, needs=("truck_model",)),
    _load("workshop", t.WORKSHOP, _workshops),
    _load("driver", t.EMPLOYEE, _drivers, needs=("employee_type",)),
    _load("mechanic", t.EMPLOYEE, _mechanics, needs=("employee_type",)),
    _load("task", t.TASK, _tasks, needs=("task_type",)),
    _load(
        "task_material", t.TASK_MATERIAL, _task_materials, needs=("material", "task")
    ),
)
TRANSACTIONS = (
    _load("trip", t.TRIP, _trips, needs=("route", "truck", "driver", "mechanic")),
    _load(
        "trip_package", t.TRIP_PACKAGE, _trip_packages, needs=("trip", "package_type")
    ),
    _load(
        "work_order",
        t.WORK_ORDER,
        _work_orders,
        needs=("order_status", "workshop", "truck"),
    ),
    _load(
        "order_task",
        t.ORDER_TASK,
        _order_tasks,
        needs=("work_order", "task", "driver", "mechanic"),
    ),
)
LOADS = LOOKUPS + ENTITIES + TRANSACTIONS
