"""Test that merging an export inserts each new natural key once and leaves existing rows unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulhouse.crosscheck import render_sql
from haulhouse.functions.costs import control_total
from haulhouse.plans.updates.export_merge import (
    CONTROL_TOTALS,
    NATURAL_KEYS,
    MERGE_AUDIT,
    MERGE_QUARANTINE,
    MERGED,
    merge_export,
    merge_master_into_tables,
    merged_fleet,
)
from haulhouse.quality.integrity import check_table_rules
from haulhouse.sources.fleet import MATERIALS, Fleet
from haulhouse.sources.layer import Layer
from tests.builders import make_repair_row, make_trip_row, write_tables
from tests.compare import assert_same_table, to_multiset, collect_sorted, run_sql


def make_stored_trip(trip_id: int, **overrides) -> dict:
    """Build the `trips` table row that corresponds to `make_trip_row()`."""
    times = {"started_at": "2020-01-10 08:30", "ended_at": "2020-01-10 18:10"}
    return (
        dict(
            trip_id=trip_id,
            **times,
            fuel_used=5,
            route_price=1000,
            driver_id=1,
            route_id=1,
            truck_id=41,
        )
        | overrides
    )


def test_merge_inserts_only_new_natural_keys_across_successive_exports(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        trucks=[{"truck_id": 40, "plate": "A"}, {"truck_id": 41, "plate": "A"}],
        routes=[{"origin_city": "North", "destination_city": "South"}],
        employees=[{"employee_id": 1, "national_id": 1001, "hourly_rate": 7}],
        trips=[
            make_stored_trip(5),
            make_stored_trip(6, fuel_used=6, driver_id=77),
            make_stored_trip(7, fuel_used=7, driver_id=2),
            make_stored_trip(8, fuel_used=8, truck_id=900),
        ],
        trip_packages=[
            {"trip_id": 5, "package_type": "S", "unit_price": 10, "quantity": 3}
        ],
        fleet_master=[
            make_trip_row(quantity=99),
            *[make_trip_row(package=("L", 50), quantity=2)] * 2,
            make_trip_row(fuel=6, driver=(None,)),
            make_trip_row(fuel=7, driver=(2,), package=None),
            make_trip_row(fuel=8, package=None),
            make_trip_row(fuel=9, package=None, plate="B"),
        ],
    )
    audit_df = merge_master_into_tables(spark, source, tmp_path)
    assert collect_sorted(audit_df.filter("known + added > 0")) == [
        ("employees", 1, 1, 1, 2),
        ("routes", 1, 1, 0, 1),
        ("trip_packages", 1, 1, 1, 2),
        ("trips", 4, 3, 2, 6),
        ("truck_models", 0, 0, 1, 1),
        ("trucks", 2, 1, 1, 3),
    ]
    assert_same_table(
        audit_df.toArrow(), run_sql(source, render_sql("merge_master_into_tables"))
    )
    merged = merged_fleet(spark, tmp_path)
    [(new_truck_id,)] = collect_sorted(merged.trucks.filter("plate = 'B'"), "truck_id")
    assert new_truck_id > 900 and collect_sorted(
        merged.trips.filter("trip_id > 8"), "truck_id"
    ) == [(40,), (new_truck_id,)]
    assert collect_sorted(merged.employees, "employee_id", "hourly_rate") == [
        (1, 7),
        (2, 100),
    ]
    assert collect_sorted(
        merged.trip_packages, "trip_id", "package_type", "quantity"
    ) == [(5, "L", 4), (5, "S", 3)]

    followup_source = write_tables(
        tmp_path / "later",
        fleet_followup=[make_trip_row(fuel=9, quantity=11, plate="B")],
    )
    audit_df = merge_master_into_tables(
        spark, followup_source, tmp_path, "fleet_followup"
    )
    assert collect_sorted(audit_df.filter("added > 0")) == [
        ("trip_packages", 2, 0, 1, 3)
    ]
    joined_df = merged_fleet(spark, tmp_path).trip_packages.join(
        merged.trips, "trip_id"
    )
    assert collect_sorted(joined_df.filter("quantity = 11"), "truck_id") == [
        (new_truck_id,)
    ]


def test_merge_quarantines_conflicting_employee_and_task_ids(spark, tmp_path):
    times = dict(
        planned_at="2020-03-10", started_at="2020-03-10", ended_at="2020-03-11"
    )
    source = write_tables(
        tmp_path / "in",
        trucks=[{"plate": "A"}],
        employees=[{"employee_id": 1, "national_id": 5}],
        repair_tasks=[{"name": "T1"}, {"name": "Brakes"}, {"name": "T1"}],
        materials=[
            {"material_id": material_id, "code": code}
            for material_id, code in enumerate(["MA", "MA", "MB"], 3)
        ],
        task_materials=[{"task_id": 1, "material_id": 4, "quantity": 2}],
        work_orders=[{"ordered_at": "2020-03-10", "truck_id": 1}],
        order_tasks=[dict(order_id=1, task_id=3, mechanic_id=9, **times)],
        fleet_master=[
            make_trip_row(),
            make_trip_row(end=None),
            make_repair_row(task=(1, "T1", 3), material=("MA", "Filter", 20)),
            make_repair_row(
                task=(1, "T1", 3), material=("MB", "Oil", 5), end="2020-03-12"
            ),
            make_repair_row(task=(2, "Paint", 3), material=("MC", "Red", 30)),
        ],
    )
    audit_df = merge_master_into_tables(spark, source, tmp_path)
    assert collect_sorted(
        audit_df.filter("table_name RLIKE 'trip|task|material|order'"),
        "table_name",
        "known",
        "added",
    ) == [
        ("materials", 2, 1),
        ("order_tasks", 1, 1),
        ("repair_tasks", 1, 0),
        ("task_materials", 1, 1),
        ("trip_packages", 0, 0),
        ("trips", 0, 0),
        ("work_orders", 1, 0),
    ]
    assert_same_table(
        audit_df.toArrow(), run_sql(source, render_sql("merge_master_into_tables"))
    )
    assert collect_sorted(
        Layer(spark, tmp_path, MERGED).read(MERGE_QUARANTINE),
        "export_name",
        "load_name",
        "reason",
    ) == [
        ("fleet_master", "employees", "employee_id is stored with another national_id"),
        ("fleet_master", "order_tasks", "task_id refers to a rejected row"),
        ("fleet_master", "repair_tasks", "task_id is stored with another name"),
        ("fleet_master", "task_materials", "task_id refers to a rejected row"),
        ("fleet_master", "trip", "ended_at is missing"),
        ("fleet_master", "trip_packages", "trip_id refers to a rejected row"),
        ("fleet_master", "trips", "driver_id refers to a rejected row"),
    ]
    merged = merged_fleet(spark, tmp_path)
    task_materials_df = merged.task_materials.join(
        merged.read(MATERIALS), "material_id"
    )
    assert collect_sorted(task_materials_df, "code", "quantity", "material_price") == [
        ("MA", 2, None),
        ("MB", None, 1),
    ]


def test_merge_preserves_integrity_and_rows_after_failure_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    def fail_on_audit_publish(
        layer: Layer, add=(), drop=(), publish=Layer.publish, **marks
    ) -> None:
        if any(part.table == MERGE_AUDIT.name for part in add):
            raise ConnectionError("stopped by the test")
        publish(layer, add, drop, **marks)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Layer, "publish", fail_on_audit_publish)
        merge_master_into_tables(spark, odd_tables, tmp_path)
    audit = {
        row.table_name: row
        for row in merge_master_into_tables(spark, odd_tables, tmp_path).collect()
    }
    original = Fleet.open(spark, odd_tables)
    merged = merged_fleet(spark, tmp_path)
    for table in NATURAL_KEYS:
        original_rows = to_multiset(original.read(table))
        merged_rows = to_multiset(merged.read(table))
        counts = audit[table.name]
        assert original_rows <= merged_rows and (
            original_rows.total(),
            merged_rows.total(),
        ) == (counts.rows_before, counts.rows_after)
    before, after = (
        {row[:2]: row[2] for row in to_multiset(check_table_rules(spark, tables))}
        for tables in (original, merged)
    )
    # The export supplies the two employee IDs that are referenced but missing in the original tables.
    resolved_violations = {
        ("trips", "driver_id has no parent"): 0,
        ("order_tasks", "mechanic_id has no parent"): 0,
    }
    assert after == before | resolved_violations

    parts = Layer(spark, tmp_path, MERGED).parts(*NATURAL_KEYS)
    rerun_audit = collect_sorted(
        merge_master_into_tables(spark, odd_tables, tmp_path),
        "table_name",
        "known",
        "added",
    )
    assert rerun_audit == sorted(
        (name, row.known + row.added, 0) for name, row in audit.items()
    )
    assert Layer(spark, tmp_path, MERGED).parts(*NATURAL_KEYS) == parts


def test_audit_and_quarantine_writes_do_not_recompute_merge(
    spark, tmp_path, write_plans
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    source = write_tables(
        tmp_path,
        trips=[make_stored_trip(5)],
        fleet_master=[make_trip_row(), make_repair_row()],
    )
    write_plans.clear()
    audit_df = merge_export(session, source, None, "fleet_master")
    plans = [plan for _, plan in write_plans]
    assert sum("fleet_master.parquet" in plan for plan in plans) == 8
    assert not any("Join" in plan or "Aggregate" in plan for plan in plans[-2:])
    totals = collect_sorted(
        audit_df.filter("control_total IS NOT NULL"),
        "table_name",
        "rows_after",
        "control_total",
    )
    assert totals == [("trip_packages", 1, 10), ("trips", 2, 2000)]


def test_audit_matches_merged_tables_with_duplicate_ids_and_nulls(spark, tmp_path):
    # Synthetic edge cases: duplicate IDs, null amounts, and a 29-digit control total.
    large_amount_row = {
        "trip_package_id": 1,
        "quantity": 2_000_000_001,
        "unit_price": "9999999999999999.99",
    }
    source = write_tables(
        tmp_path / "in",
        employees=[{"employee_id": 1, "national_id": 1001}] * 2,
        trips=[
            make_stored_trip(5, fuel_used=9),
            make_stored_trip(5, fuel_used=9),
            make_stored_trip(6, route_price=None),
        ],
        trip_packages=[*[large_amount_row] * 5, {"quantity": None}],
        fleet_master=[make_trip_row(), make_trip_row(), {}],
    )
    audit = {
        row.table_name: row
        for row in merge_export(spark, source, tmp_path, "fleet_master").collect()
    }
    merged = merged_fleet(spark, tmp_path)
    for table in NATURAL_KEYS:
        audit_row = audit[table.name]
        totals = (
            merged.read(table)
            .agg(F.count("*"), control_total(CONTROL_TOTALS.get(table)))
            .first()
        )
        assert (audit_row.rows_after, audit_row.control_total) == tuple(totals)
        assert audit_row.rows_before + audit_row.added == audit_row.rows_after
    assert [
        audit[name].rows_after
        for name in ("employees", "trips", "trip_packages", "workshops")
    ] == [2, 7, 8, 0]
