"""Incremental loads append only new rows to co-located tables, preserve bucketing, and rewrite when necessary."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from haulhouse.plans import colocation
from haulhouse.plans.colocation import COLOCATED, colocate_tables, store_colocated
from haulhouse.sources.database import Database
from haulhouse.sources.fleet import (
    OPERATIONAL_TABLES,
    ORDER_TASKS,
    TRIP_PACKAGES,
    TRIPS,
    Fleet,
)
from haulhouse.sources.layer import Layer
from tests.builders import append_table_file
from tests.compare import collect_sorted
from tests.executed import executed_plan, get_metric, iter_plan_nodes, find_scans


@pytest.fixture
def inbox(tmp_path) -> Path:
    for table in OPERATIONAL_TABLES:
        append_table_file(tmp_path / "in", table, "empty.parquet", [])
    return tmp_path / "in"


def test_incremental_load_skips_old_files_retries_idempotently_and_joins_without_shuffle(
    spark, inbox, tmp_path, monkeypatch
):
    def colocate() -> Layer:
        colocate_tables(spark, inbox, warehouse, "delivered", incremental=True)
        return Layer(spark, warehouse, COLOCATED)

    def fail_colocated_publish(layer: Layer, *parts, **marks) -> None:
        if "room" in marks:
            raise InterruptedError
        original_publish(layer, *parts, **marks)

    warehouse = tmp_path / "it's stored"
    original_publish = Layer.publish
    ingested_file = append_table_file(
        inbox,
        TRIPS,
        "a.parquet",
        [{"ended_at": "2021-01-05"}, {"ended_at": "2021-06-05"}],
    )
    append_table_file(
        inbox, TRIP_PACKAGES, "a.parquet", [{"trip_id": 1}, {"trip_id": 3}]
    )
    initial_layer = colocate()

    # Corrupt the ingested file, preserving its size and mtime, so that any read of it fails.
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(bytes(original_stat.st_size))
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_table_file(
        inbox,
        TRIPS,
        "b.parquet",
        [{"trip_id": 3, "ended_at": "2021-01-06"}, {"trip_id": 4, "ended_at": None}],
    )
    append_table_file(
        inbox, TRIP_PACKAGES, "b.parquet", [{"trip_package_id": 3, "trip_id": 2}]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Layer, "publish", fail_colocated_publish)
        colocate()
    assert spark.newSession().table("delivered.trips").count() == 2
    updated_layer = colocate()
    assert sorted(
        part.table for part in set(updated_layer.parts()) ^ set(initial_layer.parts())
    ) == ["trip_packages", "trips"]
    assert len(updated_layer.leftovers()) == 2

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    trips = collect_sorted(
        session.table("delivered.trips"), "trip_id", "end_period_id", "delivery"
    )
    assert trips == [(1, 20211, 0), (2, 20212, 0), (3, 20211, 1), (4, None, 1)]
    fleet = Fleet.from_catalog(session, "delivered")
    joined_df = (
        fleet.dated(TRIPS)
        .filter("period_id = 20211")
        .join(fleet.trip_packages, "trip_id")
    )
    plan = executed_plan(joined_df)
    assert not any("Exchange" in node.nodeName() for node in iter_plan_nodes(plan))
    assert [get_metric(scan, "numFiles") for scan in find_scans(plan, "trips")] == [2]
    assert collect_sorted(
        fleet.trips.join(fleet.trip_packages, "trip_id"), "trip_package_id"
    ) == [(1,), (2,), (3,)]


def test_table_pair_is_rewritten_on_correction_skew_or_delivery_limit(
    spark, inbox, tmp_path, monkeypatch
):
    def load_and_count_parts() -> tuple[int, int]:
        fleet = Fleet.open(spark, inbox)
        store_colocated(
            fleet, layer, database, by_period=False, rows_per_bucket=5, incremental=True
        )
        for table in (TRIPS, ORDER_TASKS):
            ids_per_part = [
                collect_sorted(layer.read(table, [part]), table.id_column)
                for part in layer.parts(table)
            ]
            assert sum(ids_per_part, []) == collect_sorted(
                fleet.read(table), table.id_column
            )
        return len(layer.parts(TRIPS)), len(layer.parts(ORDER_TASKS))

    monkeypatch.setattr(colocation, "MAX_DELIVERIES", 2)
    layer = Layer(spark, tmp_path, COLOCATED)
    database = Database(spark, "written_anew")
    append_table_file(inbox, TRIPS, "a.parquet", [{}])
    append_table_file(inbox, ORDER_TASKS, "a.parquet", [{"order_id": 1}])
    assert load_and_count_parts() == (1, 1)

    append_table_file(inbox, TRIPS, "b.parquet", [{"trip_id": 2}])
    append_table_file(
        inbox,
        ORDER_TASKS,
        "b.parquet",
        [{"order_task_id": n, "order_id": 1} for n in range(2, 30)],
    )
    assert load_and_count_parts() == (2, 1) and layer.marks["buckets"] == {
        "trip_id": 8,
        "order_id": 0,
    }

    append_table_file(inbox, TRIPS, "c.parquet", [{"trip_id": 3}])
    append_table_file(inbox, ORDER_TASKS, "c.parquet", [{"order_task_id": 30}])
    assert load_and_count_parts() == (1, 2)

    trip_parts = layer.parts(TRIPS)
    append_table_file(inbox, TRIPS, "a.parquet", [{"trip_id": 3}, {"trip_id": 1}])
    append_table_file(inbox, TRIPS, "c.parquet", [])
    append_table_file(inbox, ORDER_TASKS, "a.parquet", [{"order_id": 7}])
    assert load_and_count_parts() == (1, 1) and layer.parts(TRIPS) == trip_parts
    assert collect_sorted(
        layer.read(ORDER_TASKS).filter("order_task_id = 1"), "order_id"
    ) == [(7,)]
