"""Tests for normalisation output: quarantine, validation rules, reruns and restarts."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulhouse.operators.quarantine import QUARANTINE
from haulhouse.plans.loading import AUDIT, LoadError, get_finished_loads
from haulhouse.plans.normalize import tables as t
from haulhouse.plans.normalize.job import (
    NORMALIZED,
    normalize,
    normalize_master_strict,
    resume_normalization,
)
from haulhouse.plans.normalize.loads import LOADS, TRANSACTIONS
from haulhouse.quality.export_checks import check_columns
from haulhouse.quality.reconciliation import load_rejections, master_coverage
from haulhouse.sources.fleet import Fleet, SchemaMismatch, table_path
from haulhouse.sources.layer import Layer, TableNotReadyError
from haulhouse.sources.master import MASTER
from tests.builders import (
    make_arrow_table,
    make_repair_row,
    make_trip_row,
    make_truck,
    write_tables,
)
from tests.compare import to_multiset, collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    def normalize_rows(rows, **options) -> Layer:
        fleet = Fleet.open(spark, write_tables(tmp_path / "in", fleet_master=rows))
        return normalize(fleet, Layer(spark, tmp_path / "out", NORMALIZED), **options)

    return normalize_rows


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_tables, tmp_path_factory) -> Path:
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    normalize(Fleet.open(spark, odd_tables), Layer(spark, warehouse_dir, NORMALIZED))
    return warehouse_dir


def test_rejection_counts_match_audit_without_reloading(
    spark, odd_tables, odd_warehouse
):
    layer = Layer(spark, odd_warehouse, NORMALIZED)
    rejection_counts_df = (
        load_rejections(spark, odd_tables, odd_warehouse)
        .groupBy("load_name")
        .sum("row_count")
    )
    audit_counts = collect_sorted(
        layer.read(AUDIT).filter("rejected_count > 0"), "load_name", "rejected_count"
    )
    assert collect_sorted(rejection_counts_df) == audit_counts and len(audit_counts) > 8
    assert Layer(spark, odd_warehouse, NORMALIZED).version == layer.version


def test_invalid_rows_are_quarantined_with_reason_and_record(run):
    layer = run(
        [
            make_trip_row(),
            make_trip_row(end=None),
            make_trip_row(fuel=9999999999),
            make_trip_row(driver=(7,)),
            make_repair_row(mechanic=(7,)),
            make_repair_row(task=(2, "T" * 256, 1)),
        ]
    )
    quarantine_df = layer.read(QUARANTINE)
    assert collect_sorted(quarantine_df, "load_name", "reason") == [
        ("driver", "employee_id is not unique"),
        ("mechanic", "employee_id is not unique"),
        ("task", "name is over 255 characters"),
        ("task_material", "task_id has no parent"),
        ("trip", "driver_id has no parent"),
        ("trip", "ended_at is missing"),
        ("trip", "fuel_used does not fit int"),
    ]
    record = json.loads(quarantine_df.filter("reason LIKE 'fuel%'").first().record)
    assert (record["fuel_used"], record["plate"]) == (9999999999, "A")


def test_trip_with_fractional_fuel_or_null_driver_loads_without_packages(run):
    layer = run(
        [make_trip_row(fuel=12.9), make_trip_row(fuel=3, driver=(None,))],
        only=["trip_package"],
    )
    assert collect_sorted(layer.read(t.TRIP), "fuel_used", "driver_id") == [
        (3, None),
        (12, 1),
    ]
    assert layer.read(t.TRIP_PACKAGE).isEmpty()


def test_ambiguous_lookups_fan_out_rows(run):
    layer = run(
        [
            make_repair_row(workshop="W1"),
            make_repair_row(workshop="W2") | make_truck(brand="B2"),
        ],
        only=["order_task"],
    )
    assert [
        layer.read(table).count() for table in (t.TRUCK, t.WORK_ORDER, t.ORDER_TASK)
    ] == [2, 4, 4]


def test_trailing_spaces_create_distinct_trucks_unless_padding_is_ignored(
    spark, run, tmp_path
):
    def make_trip_with_plate(plate: str, fuel: int) -> dict:
        return make_trip_row(fuel=fuel) | {"camion_patente": plate}

    plates = ["AB1", "AB1 ", "AB1" + " " * 300, " AB1", "ab1", "AB1\t", "", "  "]
    material_names = ["Oil", "Oil 1", "Oil1 "]
    rows = [
        *map(make_trip_with_plate, plates, range(8)),
        *(make_repair_row(material=("MA ", name, 1)) for name in material_names),
    ]
    exact_match_layer = run(rows, only=["truck"])
    assert exact_match_layer.read(t.TRUCK).count() == 8
    resume_normalization(spark, tmp_path / "in", tmp_path / "out", ignore_padding=True)
    layer = Layer(spark, tmp_path / "out", NORMALIZED)
    trips_df = layer.read(t.TRIP).join(layer.read(t.TRUCK), "truck_id")
    assert collect_sorted(trips_df.groupBy("plate").count()) == [
        ("", 2),
        (" AB1", 1),
        ("AB1", 3),
        ("AB1\t", 1),
        ("ab1", 1),
    ]
    collated_df = Fleet.open(spark, tmp_path / "in").master.selectExpr(
        "camion_patente COLLATE UTF8_BINARY_RTRIM"
    )
    assert layer.read(t.TRUCK).count() == collated_df.distinct().count()
    assert collect_sorted(layer.read(t.MATERIAL), "code", "name") == [
        ("MA", "Oil"),
        ("MA", "Oil1"),
    ]
    assert collect_sorted(
        master_coverage(spark, tmp_path / "in", tmp_path / "out"), "outcome"
    ) == [("loaded",), ("loaded",)]
    resume_normalization(spark, tmp_path / "in", tmp_path / "out")
    assert Layer(spark, tmp_path / "out", NORMALIZED).version == layer.version


def test_master_coverage_reconciles_every_export_row(spark, tmp_path):
    rows = [
        *[make_trip_row()] * 2,
        make_trip_row(plate=None),
        make_trip_row() | {"recorrido_ciudad_destino": None},
        make_trip_row(end=None),
        make_trip_row(plate="B"),
        make_trip_row(plate="B") | {"camion_nro_motor": "another"},
        make_repair_row(),
        make_repair_row(plate="B"),
        make_repair_row("2020-04-01") | {"taller_mail": None},
        make_repair_row(task=(2, None, 1)),
        make_repair_row(mechanic=(None,)),
        make_repair_row(end=None),
        make_truck(),
    ]
    assert collect_sorted(
        master_coverage(spark, write_tables(tmp_path, fleet_master=rows))
    ) == [
        *(
            ("maintenance", outcome, 1)
            for outcome in "loaded multiplied no_mechanic no_order no_task rejected".split()
        ),
        ("other", "ignored", 1),
        ("trip", "loaded", 2),
        ("trip", "multiplied", 2),
        *(("trip", outcome, 1) for outcome in ("no_route", "no_truck", "rejected")),
    ]


def test_strict_failure_reports_load_and_rule_and_leaves_no_partial_output(
    spark, run, tmp_path
):
    with pytest.raises(
        LoadError, match="Load mechanic failed: employee_id is not unique"
    ):
        run([make_trip_row(driver=(7,)), make_repair_row(mechanic=(7,))], strict=True)
    layer = Layer(spark, tmp_path / "out", NORMALIZED)
    assert get_finished_loads(layer) == {load.name for load in LOADS[:11]}
    assert layer.read(t.EMPLOYEE, layer.parts(t.EMPLOYEE)).count() == 1
    for unfinished_table in (t.EMPLOYEE, t.TASK):
        with pytest.raises(TableNotReadyError):
            layer.read(unfinished_table)
    assert layer.parts(QUARANTINE, t.TASK) == [] and layer.leftovers() == []
    assert "mechanic" in layer.marks["failure"]
    with pytest.raises(LoadError, match="Load mechanic failed"):
        resume_normalization(spark, tmp_path / "in", tmp_path / "out")
    lenient_audit_df = resume_normalization(
        spark, tmp_path / "in", tmp_path / "out", strict=False
    )
    assert collect_sorted(
        lenient_audit_df.filter("load_name IN ('driver', 'mechanic')"), "row_count"
    ) == [(0,), (0,)]


@pytest.mark.parametrize(
    "extra_rows, statuses",
    [
        ([make_repair_row() | {"taller_mail": None}], ["done"] * 18),
        ([make_trip_row(end=None)], ["done"] * 14 + ["failed"] + ["skipped"] * 3),
    ],
)
def test_strict_report_lists_status_per_load(spark, tmp_path, extra_rows, statuses):
    report = normalize_master_strict(
        spark, write_tables(tmp_path, fleet_master=[make_trip_row(), *extra_rows])
    ).collect()
    assert [row.status for row in report] == statuses
    assert all((row.row_count is None) == (row.status != "done") for row in report)


def test_reload_preserves_parent_tables_and_invalidates_dependents(
    spark, run, tmp_path
):
    layer = run([make_trip_row(), make_repair_row()])
    truck_parts = layer.parts(t.TRUCK)
    trip_parts = layer.parts(t.TRIP)
    normalize(Fleet.open(spark, tmp_path / "in"), layer, only=["trip"])
    assert layer.parts(t.TRUCK) == truck_parts and layer.parts(t.TRIP) != trip_parts
    assert {load.name for load in LOADS} - get_finished_loads(layer) == {"trip_package"}
    assert [layer.read(table).count() for table in (t.TRIP, t.ORDER_TASK)] == [1, 1]
    with pytest.raises(TableNotReadyError, match="no finished trip_package table"):
        layer.read(t.TRIP_PACKAGE)


@pytest.mark.parametrize("resume", [False, True])
def test_changed_export_invalidates_all_previous_loads(run, resume):
    run([make_trip_row()], only=["route", "brand"])
    layer = run([make_trip_row() | {"recorrido_km": 77}], only=["route"], resume=resume)
    assert collect_sorted(layer.read(t.ROUTE), "km") == [(77,)] and get_finished_loads(
        layer
    ) == {"route"}


@pytest.mark.parametrize("changed", ["a.parquet", "b.parquet"])
def test_same_size_change_to_any_export_file_triggers_reload(spark, tmp_path, changed):
    def write_and_load_distances(filename: str, km: int) -> list[tuple]:
        pq.write_table(
            make_arrow_table(MASTER, [make_trip_row() | {"recorrido_km": km}]),
            export_dir / filename,
        )
        layer = normalize(
            Fleet.open(spark, tmp_path),
            Layer(spark, tmp_path, NORMALIZED),
            only=["route"],
            resume=True,
        )
        return collect_sorted(layer.read(t.ROUTE), "km")

    export_dir = Path(table_path(tmp_path, MASTER))
    export_dir.mkdir()
    pq.write_table(
        make_arrow_table(MASTER, [make_trip_row() | {"recorrido_km": 20}]),
        export_dir / "a.parquet",
    )
    assert write_and_load_distances("b.parquet", 20) == [(20,)]
    assert write_and_load_distances(changed, 77) == [(20,), (77,)]
    assert len({file.stat().st_size for file in export_dir.iterdir()}) == 1


@pytest.mark.parametrize("strict", [False, True])
def test_load_is_written_without_sort(spark, run, strict):
    run([make_trip_row()], only=["route"], strict=strict)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan


def test_restart_preserves_finished_loads_and_is_idempotent(
    spark, odd_tables, odd_warehouse, tmp_path
):
    transaction_loads = {load.name for load in TRANSACTIONS}

    class FailingStorageLayer(Layer):
        def publish(self, add=(), drop=(), **metadata):
            if transaction_loads.intersection(part.name for part in add):
                raise ConnectionError
            super().publish(add, drop, **metadata)

    with pytest.raises(ConnectionError):
        normalize(
            Fleet.open(spark, odd_tables),
            FailingStorageLayer(spark, tmp_path, NORMALIZED),
        )
    interrupted_layer = Layer(spark, tmp_path, NORMALIZED)
    assert interrupted_layer.leftovers()

    audit_rows = collect_sorted(resume_normalization(spark, odd_tables, tmp_path))
    baseline_counts = collect_sorted(
        Layer(spark, odd_warehouse, NORMALIZED).read(AUDIT), "load_name", "row_count"
    )
    assert audit_rows == [
        (name, row_count, 2 if name in transaction_loads else 1)
        for name, row_count in baseline_counts
    ]
    resumed_layer = Layer(spark, tmp_path, NORMALIZED)
    assert set(interrupted_layer.parts()) < set(resumed_layer.parts())
    assert all(
        resumed_layer.read(load.table).count() == dict(baseline_counts)[load.name]
        for load in TRANSACTIONS
    )

    assert (
        collect_sorted(resume_normalization(spark, odd_tables, tmp_path)) == audit_rows
    )
    assert Layer(spark, tmp_path, NORMALIZED).version == resumed_layer.version


def test_gapless_ids_are_independent_of_row_order_and_partitioning(spark, odd_tables):
    fleet = Fleet.open(spark, odd_tables)
    repartitioned_fleet = fleet.replacing(fleet_master=fleet.master.repartition(5))
    baseline_df, repartitioned_df = (
        normalize(
            source,
            Layer(spark, None, NORMALIZED),
            only=["work_order"],
            gapless_ids=True,
        ).read(t.WORK_ORDER)
        for source in (fleet, repartitioned_fleet)
    )
    assert to_multiset(baseline_df) == to_multiset(repartitioned_df)
    assert collect_sorted(baseline_df, "order_id") == [
        (i + 1,) for i in range(baseline_df.count())
    ]


def test_export_schema_mismatch_fails_before_publishing(spark, tmp_path):
    export = make_arrow_table(MASTER, [make_trip_row()]).drop_columns("camion_patente")
    export = export.drop_columns("recorrido_km").append_column(
        "recorrido_km", [["200"]]
    )
    pq.write_table(export, table_path(tmp_path, MASTER))
    expected_message = "camion_patente should be string but is missing; recorrido_km should be int but is string"
    layer = Layer(spark, tmp_path, NORMALIZED)
    with pytest.raises(SchemaMismatch, match=expected_message):
        normalize(Fleet.open(spark, tmp_path), layer)
    assert layer.version == 0
    with pytest.raises(SchemaMismatch, match=expected_message):
        check_columns(spark, tmp_path)
