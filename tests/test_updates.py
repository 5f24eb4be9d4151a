"""Test that incremental updates match a full rebuild, rewrite only affected data, and are idempotent."""

from __future__ import annotations

import pytest

from haulhouse.crosscheck import render_sql
from haulhouse.operators.quarantine import QUARANTINE
from haulhouse.plans.star.tables import FACT_MAINTENANCE_CORRECTED
from haulhouse.plans.updates import facts
from haulhouse.plans.updates.double_entries import (
    remove_double_entries,
    get_deduplicated_fleet,
)
from haulhouse.plans.updates.upserts import upsert_employees, upsert_trucks
from haulhouse.sources.fleet import EMPLOYEES, OPERATIONAL_TABLES, TRUCKS, Fleet
from haulhouse.sources.layer import Layer
from tests.builders import make_trip_row, write_tables
from tests.compare import assert_same_table, to_multiset, collect_sorted, run_sql


@pytest.mark.parametrize(
    "job, table", [(upsert_employees, EMPLOYEES), (upsert_trucks, TRUCKS)]
)
def test_upsert_is_idempotent(spark, odd_tables, tmp_path, job, table):
    def read_stored_rows():
        layer = Layer(spark, tmp_path, f"upserted_{table.name}")
        return to_multiset(layer.read(table)), to_multiset(layer.read(QUARANTINE))

    assert set(collect_sorted(job(spark, odd_tables, tmp_path), "action")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    rows, quarantined_rows = read_stored_rows()
    assert set(collect_sorted(job(spark, odd_tables, tmp_path), "action")) == {
        ("unchanged",)
    }
    assert read_stored_rows() == (rows, quarantined_rows) and quarantined_rows


def test_upsert_keeps_latest_valid_record_and_breaks_ties_by_greatest_value(
    spark, tmp_path
):
    rows = [
        make_trip_row("2021-01-01", driver=(1, 1990, 900)),
        make_trip_row("2022-01-01", driver=(1, 1990, 100)),
        make_trip_row("2022-01-01", driver=(1, 1990, 200)),
        make_trip_row("2023-01-01", driver=(1, 1990, 300)) | {"chofer_mail": None},
        make_trip_row(None, driver=(1, 1990, 400)),
    ]
    merged_df = upsert_employees(
        spark,
        write_tables(tmp_path / "in", fleet_master=rows, employees=[{}, {}]),
        tmp_path,
    )
    assert collect_sorted(merged_df, "employee_id", "hourly_rate", "action") == [
        (1, 200, "updated"),
        (2, 1, "unchanged"),
    ]
    quarantined_df = Layer(spark, tmp_path, "upserted_employees").read(QUARANTINE)
    assert collect_sorted(quarantined_df, "reason") == [
        ("dated_at is missing",),
        ("email is missing",),
    ]


def test_trip_batches_are_idempotent_and_resume_after_restart(
    spark, odd_tables, tmp_path
):
    fleet = Fleet.open(spark, odd_tables)
    layer = Layer(spark, tmp_path, facts.TRIP_TOTALS.name)
    for last_trip_id in (300, 300, 100):
        facts.merge_trip_batch(fleet, layer, last_trip_id)
    assert layer.version == 1
    partitions_before = set(layer.parts())
    facts.merge_trip_batch(fleet, layer, 302)
    assert (
        1 <= len(partitions_before - set(layer.parts())) <= 2 < len(partitions_before)
    )
    merged_df = facts.merge_trip_fact(spark, odd_tables, tmp_path, batches=2)
    assert_same_table(
        merged_df.toArrow(), run_sql(odd_tables, render_sql("merge_trip_fact"))
    )


def drop_latest_rows(fleet: Fleet, *table_names: str) -> Fleet:
    """Simulate an earlier snapshot by dropping rows with the highest 20% of IDs from each named table."""
    filtered_tables = {}
    for table in (table for table in OPERATIONAL_TABLES if table.name in table_names):
        ids = collect_sorted(fleet.read(table), table.id_column)
        filtered_tables[table.name] = fleet.read(table).filter(
            f"{table.id_column} < {ids[len(ids) * 4 // 5][0]}"
        )
    return fleet.replacing(**filtered_tables)


def test_trip_merge_handles_late_arriving_packages_and_trucks(
    spark, odd_tables, tmp_path
):
    earlier_snapshot = drop_latest_rows(
        Fleet.open(spark, odd_tables), "trips", "trip_packages", "trucks"
    )
    facts.merge_trip_fact(spark, earlier_snapshot, tmp_path, batches=1)
    merged_df = facts.merge_trip_fact(spark, odd_tables, tmp_path, batches=1)
    assert_same_table(
        merged_df.toArrow(), run_sql(odd_tables, render_sql("merge_trip_fact"))
    )
    partitions_before = Layer(spark, tmp_path, facts.TRIP_TOTALS.name).parts()
    facts.merge_trip_fact(spark, odd_tables, tmp_path)
    assert Layer(spark, tmp_path, facts.TRIP_TOTALS.name).parts() == partitions_before


def test_removes_duplicates_and_remaps_child_rows_to_retained_parent(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        trips=[{}, {}, {"fuel_used": 2}],
        trip_packages=[{"trip_id": 1}, {"trip_id": 2}, {"trip_id": 9}, {}],
        work_orders=[{"status": "a"}, {"status": "A"}, {"status": "a"}],
        order_tasks=[
            {"order_id": 3},
            {"order_id": 1},
            {"order_id": 3},
            {"order_id": 2},
        ],
    )
    assert collect_sorted(remove_double_entries(spark, source, tmp_path)) == [
        ("order_tasks", 1, "moved", 1),
        ("order_tasks", 2, "removed", 1),
        ("order_tasks", 3, "removed", 1),
        ("trip_packages", 2, "moved", 1),
        ("trips", 2, "removed", 1),
        ("work_orders", 3, "removed", 1),
    ]
    deduplicated_fleet = get_deduplicated_fleet(spark, source, tmp_path)
    assert collect_sorted(deduplicated_fleet.trip_packages, "trip_id") == [
        (None,),
        (1,),
        (1,),
        (9,),
    ]
    assert collect_sorted(
        deduplicated_fleet.order_tasks, "order_task_id", "order_id"
    ) == [(1, 1), (4, 2)]
    assert remove_double_entries(spark, deduplicated_fleet).isEmpty()
