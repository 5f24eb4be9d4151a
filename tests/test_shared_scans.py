"""Tests that shared scans, which reduce reads of the export, produce the same output as independent loads."""

from __future__ import annotations

import pytest

from haulhouse.operators.quarantine import QUARANTINE
from haulhouse.plans.normalize import tables as t
from haulhouse.plans.normalize.job import NORMALIZED, normalize
from haulhouse.plans.normalize.loads import ENTITIES, LOADS, LOOKUPS
from haulhouse.sources import master as m
from haulhouse.sources.fleet import Fleet
from haulhouse.sources.layer import Layer
from tests.builders import (
    make_person,
    make_repair_row,
    make_trip_row,
    make_truck,
    write_tables,
)
from tests.compare import to_multiset, collect_sorted

# Synthetic data: duplicate, all-null and partially null rows, plus one with both trip and repair fields.
EDGE_CASE_EXPORT = [
    *[make_trip_row(), make_repair_row()] * 2,
    {},
    make_trip_row(plate=None, driver=(None,), package=None),
    make_trip_row(plate="B") | make_truck("B", brand=None),
    make_trip_row(plate="C", driver=(2,))
    | make_repair_row(plate="C", task=(2, "T2", 1), workshop="W2", mechanic=(2,)),
    make_trip_row(driver=(3,)) | make_person(m.MECHANIC, 4),
    make_repair_row(task=(None, None, None), material=("MB", None, 5)),
    make_repair_row(task=(3, "T3", 1), material=None),
]


@pytest.fixture
def run(spark, tmp_path):
    def normalize_rows(rows, **options) -> Layer:
        fleet = Fleet.open(spark, write_tables(tmp_path, fleet_master=rows))
        return normalize(fleet, Layer(spark, None, NORMALIZED), **options)

    return normalize_rows


def test_shared_scans_produce_same_tables_and_rejections(run):
    def collect_tables(layer: Layer) -> dict:
        reference_tables = {load.table for load in LOOKUPS + ENTITIES}
        return {
            table.name: to_multiset(layer.read(table))
            for table in (*reference_tables, QUARANTINE)
        }

    layer = run(EDGE_CASE_EXPORT, gapless_ids=True, share_scans=True)
    assert collect_sorted(layer.read(t.EMPLOYEE), "employee_id") == [
        (1,),
        (3,),
        (4,),
        (9,),
    ]
    assert collect_tables(layer) == collect_tables(
        run(EDGE_CASE_EXPORT, gapless_ids=True)
    )


def test_empty_export_produces_empty_tables(run):
    layer = run([], strict=True, share_scans=True)
    assert [load.name for load in LOADS if not layer.read(load.table).isEmpty()] == [
        "employee_type"
    ]
