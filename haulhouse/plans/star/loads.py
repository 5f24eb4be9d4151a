"""Load definitions for the star schema, and access to its tables whether persisted or computed on demand."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from haulhouse.functions.age_bands import BOOKED_BANDS
from haulhouse.functions.costs import STANDARD_RATES, Rates
from haulhouse.plans.loading import Load, get_finished_loads, get_load_names
from haulhouse.plans.star import booked, corrected
from haulhouse.plans.star import tables as t
from haulhouse.sources.fleet import (
    EMPLOYEES,
    ORDER_TASKS,
    REPAIR_TASKS,
    ROUTES,
    TASK_MATERIALS,
    TRIP_PACKAGES,
    TRIPS,
    TRUCK_MODELS,
    TRUCKS,
    WORK_ORDERS,
    WORKSHOPS,
    Fleet,
)
from haulhouse.sources.layer import Layer
from haulhouse.sources.schema import Table, create_local_df

STAR = "star"


class Star:
    """A star schema over the operational tables, read from `layer` if given and otherwise computed on demand.

    Computing on demand suits a single report, since Spark prunes whatever the report doesn't use. A persisted
    star schema includes a copy of `task_materials`, so its reports don't depend on the operational tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        fleet: Fleet | None,
        rates: Rates = STANDARD_RATES,
        layer: Layer | None = None,
    ) -> None:
        self.spark = spark
        self.fleet = fleet
        self.rates = rates
        self.layer = layer
        self.read = cache(self._read)

    def _read(self, table: Table) -> DataFrame:
        if self.layer:
            return self.layer.read(table)
        if table is TASK_MATERIALS:
            return self.fleet.task_materials
        return table.conform(
            next(load for load in LOADS if load.table is table).rows(self)
        )


def _make_load(
    table: Table, build_df: Callable[[Star], DataFrame], *reads: Table
) -> Load:
    """Create a load that depends on its referenced dimensions and validates primary and foreign keys before publishing."""
    dimensions = tuple(fk.parent.name for fk in table.links)
    return Load(table.name, table, build_df, dimensions, reads, verify_keys=True)


def _make_fact_load(
    table: Table, build_df: Callable[[Star], DataFrame], *reads: Table
) -> Load:
    return replace(_make_load(table, build_df, *reads), partition_by=("period_id",))


def _make_copy_load(dimension: Table, source: Table) -> Load:
    return _make_load(dimension, lambda star: star.fleet.read(source), source)


def _booked_maintenance(star: Star) -> DataFrame:
    return booked.maintenance_fact(star.fleet, star.read(t.DIM_PERIOD), star.rates)


def _booked_trips(star: Star) -> DataFrame:
    return booked.trip_fact(star.fleet, star.read(t.DIM_PERIOD), star.rates)


_VEHICLES_AND_STAFF = (TRUCKS, TRUCK_MODELS, EMPLOYEES)
_MAINTENANCE_INPUTS = (
    ORDER_TASKS,
    WORK_ORDERS,
    WORKSHOPS,
    REPAIR_TASKS,
    TASK_MATERIALS,
    *_VEHICLES_AND_STAFF,
)
_TRIP_INPUTS = (TRIPS, TRIP_PACKAGES, ROUTES, *_VEHICLES_AND_STAFF)

DIMENSIONS = (
    _make_copy_load(t.DIM_TASK, REPAIR_TASKS),
    _make_copy_load(t.DIM_ROUTE, ROUTES),
    _make_copy_load(t.DIM_WORKSHOP, WORKSHOPS),
    _make_load(
        t.DIM_BRAND,
        lambda star: star.fleet.truck_models.select("brand").dropna().distinct(),
        TRUCK_MODELS,
    ),
    _make_copy_load(t.DIM_MODEL, TRUCK_MODELS),
    _make_copy_load(t.DIM_TRUCK, TRUCKS),
    _make_load(t.DIM_PERIOD, lambda star: booked.periods_with_trips(star.fleet), TRIPS),
    _make_load(
        t.DIM_AGE_BAND,
        lambda star: create_local_df(
            star.spark, BOOKED_BANDS, t.DIM_AGE_BAND.ddl
        ).coalesce(1),
    ),
)
BOOKED_FACTS = (
    _make_fact_load(t.FACT_MAINTENANCE, _booked_maintenance, *_MAINTENANCE_INPUTS),
    _make_fact_load(t.FACT_TRIP, _booked_trips, *_TRIP_INPUTS),
)
CORRECTED_FACTS = (
    _make_fact_load(
        t.FACT_MAINTENANCE_CORRECTED,
        lambda star: corrected.maintenance_fact(star.fleet, star.rates),
        *_MAINTENANCE_INPUTS,
    ),
    _make_fact_load(
        t.FACT_TRIP_CORRECTED,
        lambda star: corrected.trip_fact(star.fleet, star.rates),
        *_TRIP_INPUTS,
    ),
)
BOOKED_STAR = DIMENSIONS + BOOKED_FACTS
LOADS = BOOKED_STAR + CORRECTED_FACTS


def changed_inputs(layer: Layer, fleet: Fleet) -> list[str]:
    """Return the names of the finished loads' source tables that have changed or are missing in `fleet`."""
    sources = {
        source
        for load in LOADS
        if load.name in get_finished_loads(layer)
        for source in load.reads
    }
    fingerprints = {
        source.name: fleet.has(source) and fleet.stamp(source) for source in sources
    }
    return sorted(
        name
        for name, fingerprint in fingerprints.items()
        if fingerprint != layer.marks["inputs"].get(name)
    )


def is_complete(layer: Layer) -> bool:
    return get_finished_loads(layer).issuperset(get_load_names(BOOKED_STAR))


def is_current(layer: Layer, fleet: Fleet, rates: Rates) -> bool:
    """Check whether the layer holds a complete booked star schema built from these tables and rates."""
    same_rates = layer.marks.get("options") == {"rates": str(rates)}
    return same_rates and is_complete(layer) and not changed_inputs(layer, fleet)
