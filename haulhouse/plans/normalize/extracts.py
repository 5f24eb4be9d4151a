"""Entry points for loading individual normalised tables.

Each loader overwrites its table in the warehouse after loading any missing dependencies. Rejected rows are quarantined
and row counts are recorded in the audit table. It returns the written rows joined with their parent attributes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from haulhouse.operators.numbering import with_row_numbers
from haulhouse.plans.normalize import tables as t
from haulhouse.plans.normalize.job import NORMALIZED, normalize
from haulhouse.plans.normalize.views import normalized_fleet
from haulhouse.sources import master as m
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir


def _run_normalize_loads(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir,
    *load_names: str,
) -> Layer:
    return normalize(
        Fleet.open(spark, source),
        Layer(spark, warehouse_dir, NORMALIZED),
        only=load_names,
    )


def _read_truck_details(layer: Layer) -> DataFrame:
    models = normalized_fleet(layer).truck_models.withColumnRenamed(
        "name", "model_name"
    )
    return layer.read(t.TRUCK).join(models, "model_id")


def load_labels(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load the four name-only lookup tables: brands, order statuses, task types and employee types.

    Returns one row per `kind` and name; `label_id` is unique within its kind. Both employee types are always present.
    """
    layer = _run_normalize_loads(
        spark, source, warehouse_dir, *(table.name for table in t.LABELS)
    )
    label_dfs = [
        layer.read(table).selectExpr(
            f"'{table.name}' AS kind", "name", f"{table.id_column} AS label_id"
        )
        for table in t.LABELS
    ]
    return reduce(DataFrame.unionByName, label_dfs)


def load_route(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load routes, with one row per distinct origin, destination, price and distance.

    Rows with a missing city are not routes and are skipped. Routes with a missing price or distance are rejected.
    """
    return _run_normalize_loads(spark, source, warehouse_dir, "route").read(t.ROUTE)


def load_package_type(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load package types with their size limits and price.

    A type sold at two prices produces two rows. Types with a missing limit or price are rejected.
    """
    return _run_normalize_loads(spark, source, warehouse_dir, "package_type").read(
        t.PACKAGE_TYPE
    )


def load_material(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load materials, stripping the spurious trailing numeric character from their names.

    Names are cleaned before deduplication, so 'Filter1' and 'Filter2' are one material. A code may still have
    several rows with different prices.
    """
    return _run_normalize_loads(spark, source, warehouse_dir, "material").read(
        t.MATERIAL
    )


def load_workshop(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load workshops that have an email address.

    Orders join to workshops on email and address. A different phone number or spelling produces a separate workshop.
    """
    return _run_normalize_loads(spark, source, warehouse_dir, "workshop").read(
        t.WORKSHOP
    )


def load_truck_model(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load truck models, each linked to its brand.

    The natural key is name, tank capacity, load capacity, speed and brand. Rows without a valid brand are skipped.
    """
    return normalized_fleet(
        _run_normalize_loads(spark, source, warehouse_dir, "truck_model")
    ).truck_models


def load_truck(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load trucks, each linked to every model with a matching name and specifications.

    A plate has one row per distinct chassis, engine and registration, and per brand of its model.
    """
    trucks = _read_truck_details(
        _run_normalize_loads(spark, source, warehouse_dir, "truck")
    )
    return trucks.select(
        "truck_id",
        *m.TRUCK,
        "model_name",
        "tank_capacity",
        "load_capacity",
        "max_speed",
        "brand",
    )


def load_employee(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load drivers and mechanics keyed by staff number, rejecting numbers with conflicting records.

    Incomplete records are rejected first, so they don't conflict with a complete one. Drivers and mechanics
    share the table but are audited as two loads.
    """
    return normalized_fleet(
        _run_normalize_loads(spark, source, warehouse_dir, "driver", "mechanic")
    ).employees


def load_task(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load repair tasks keyed by task code, rejecting codes with conflicting definitions.

    Rows without a code or a valid task type are skipped. Two codes may share a name.
    """
    return normalized_fleet(
        _run_normalize_loads(spark, source, warehouse_dir, "task")
    ).repair_tasks


def load_task_material(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load the materials used by each repair task.

    A task is linked to every material with a matching code. `quantity` is null because the export doesn't provide it.
    """
    layer = _run_normalize_loads(spark, source, warehouse_dir, "task_material")
    material_columns = [f"{column} AS material_{column}" for column in m.MATERIAL]
    task_materials = layer.read(t.TASK_MATERIAL).join(
        layer.read(t.MATERIAL), "material_id"
    )
    return task_materials.selectExpr(
        "task_material_id", "task_id", *material_columns, "quantity"
    )


def load_trip(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load trips from the export's package lines, each with its route and truck.

    A trip is loaded once for each route between its cities and each truck with its plate. End time, price and fuel
    are required, and fuel is truncated to whole litres. The driver may be null, but must otherwise be a known one.
    """
    layer = _run_normalize_loads(spark, source, warehouse_dir, "trip")
    return (
        layer.read(t.TRIP)
        .join(layer.read(t.ROUTE).withColumnRenamed("price", "list_price"), "route_id")
        .join(
            _read_truck_details(layer).select(
                "truck_id", "plate", "engine_no", "brand"
            ),
            "truck_id",
        )
        .drop("route_id", "truck_id")
    )


def load_trip_package(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load package quantities per trip, package type and price charged.

    Lines join to trips on all trip attributes, so lines with a null driver or fractional fuel have no match.
    Quantities from duplicate export rows are summed.
    """
    layer = _run_normalize_loads(spark, source, warehouse_dir, "trip_package")
    trips = layer.read(t.TRIP).join(layer.read(t.TRUCK), "truck_id")
    package_types = layer.read(t.PACKAGE_TYPE).withColumnsRenamed(
        {"name": "package_type", "price": "list_price"}
    )
    trip_packages = (
        layer.read(t.TRIP_PACKAGE)
        .join(trips, "trip_id")
        .join(package_types, "package_type_id")
    )
    return trip_packages.select(
        "trip_package_id",
        "plate",
        "started_at",
        "driver_id",
        "package_type",
        "list_price",
        "unit_price",
        "quantity",
    )


def load_work_order(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load work orders from the export's maintenance rows, each with its status, truck and workshop.

    An order is loaded once for each truck with its plate and each workshop with its email and address. Orders
    without a match or a status are not loaded.
    """
    layer = _run_normalize_loads(spark, source, warehouse_dir, "work_order")
    workshop_columns = [
        f"{column} AS workshop_{column}" for column in ("name", "email", "phone")
    ]
    return (
        normalized_fleet(layer)
        .work_orders.join(_read_truck_details(layer), "truck_id")
        .join(layer.read(t.WORKSHOP), "workshop_id")
        .selectExpr(
            "order_id",
            "ordered_at",
            "status",
            "plate",
            "engine_no",
            "brand",
            *workshop_columns,
        )
    )


def load_order_task(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Load task executions from the export's per-material rows, each with its order, task and mechanic.

    An execution is linked to every order with a matching time and plate and every task with a matching name.
    Planned start, start and end are required, but need not be in chronological order.
    """
    layer = _run_normalize_loads(spark, source, warehouse_dir, "order_task")
    orders = layer.read(t.WORK_ORDER).join(layer.read(t.TRUCK), "truck_id")
    return (
        layer.read(t.ORDER_TASK)
        .join(orders, "order_id")
        .join(
            layer.read(t.WORKSHOP).withColumnRenamed("email", "workshop_email"),
            "workshop_id",
        )
        .select(
            "order_task_id",
            *m.EXECUTION,
            "task_id",
            "mechanic_id",
            "ordered_at",
            "plate",
            "workshop_email",
        )
    )


def number_trips(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Assign deterministic ids 1 to n to the export's trips, ordered by start, end, driver and plate.

    Nulls sort first. Ids are unaffected by duplicate rows or by the export's row order or partitioning.
    """
    key_fields = {
        "started_at": m.TRIP["started_at"],
        "ended_at": m.TRIP["ended_at"],
        **m.DRIVER_ID,
        **m.PLATE,
    }
    trips = (
        m.select_fields(Fleet.open(spark, source).master, key_fields)
        .filter("started_at IS NOT NULL")
        .distinct()
    )
    return with_row_numbers(trips, "trip_id", list(key_fields))
