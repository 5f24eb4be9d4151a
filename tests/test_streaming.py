"""Test that streaming jobs produce the same table regardless of row order, batch boundaries and restarts."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from haulhouse.crosscheck import render_sql
from haulhouse.jobs import JOBS
from haulhouse.operators import merging
from haulhouse.operators.quarantine import QUARANTINE
from haulhouse.sources import fleet
from haulhouse.sources.layer import Layer
from haulhouse.sources.master import MASTER
from haulhouse.streaming.export import (
    EXPORTED_EXECUTIONS,
    EXPORTED_TRIPS,
    stream_master_tasks,
    stream_master_trips,
)
from haulhouse.streaming.orders import (
    ORDER_PROGRESS,
    REPAIR_SESSIONS,
    TRUCK_BUCKETS,
    stream_repair_spells,
)
from haulhouse.streaming.runner import Pace
from haulhouse.streaming.trips import TRUCK_COSTS, TRUCK_POSITIONS, stream_trip_costs
from tests.builders import (
    make_arrow_table,
    make_repair_row,
    make_trip_row,
    write_tables,
)
from tests.compare import assert_same_table, to_multiset, collect_sorted, run_sql

STREAMING_TABLES = (MASTER, fleet.TRIPS, fleet.WORK_ORDERS, fleet.ORDER_TASKS)
STATIC_TABLES = (fleet.TRUCKS, fleet.EMPLOYEES, fleet.ROUTES)
NUM_BATCHES = 3


def write_batch(source_dir: Path, input_dir: Path, batch_index: int) -> None:
    """Write a random third of each streaming table as a new input file."""
    for table in STREAMING_TABLES:
        rows = pq.read_table(fleet.table_path(source_dir, table))
        shuffled_indices = Random(table.name).sample(
            range(rows.num_rows), rows.num_rows
        )
        table_dir = Path(fleet.table_path(input_dir, table))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.take(shuffled_indices[batch_index::NUM_BATCHES]),
            table_dir / f"{batch_index}.parquet",
        )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_exactly_once_on_failure_before_or_after_publish(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "in"
    original_publish = Layer.publish
    write_batch(odd_tables, input_dir, 0)
    write_batch(odd_tables, input_dir, 1)
    for table in STATIC_TABLES:
        pq.write_table(
            pq.read_table(fleet.table_path(odd_tables, table)),
            fleet.table_path(input_dir, table),
        )

    def run(max_pieces: int = 1):
        return JOBS[name](
            spark,
            input_dir,
            tmp_path / "out",
            Pace(files_per_batch=1, max_pieces=max_pieces),
        )

    def fail_in_second_batch(after_publishing: bool):
        def failing_publish(layer, add, drop, batch_id):
            if batch_id == 0 or after_publishing:
                original_publish(layer, add, drop, batch_id=batch_id)
            if batch_id == 1:
                raise ConnectionError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Layer, "publish", failing_publish)
            run()

    fail_in_second_batch(after_publishing=False)
    fail_in_second_batch(after_publishing=True)
    write_batch(odd_tables, input_dir, 2)
    assert_same_table(
        run(max_pieces=2).toArrow(), run_sql(odd_tables, render_sql(name))
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_truck_position", TRUCK_POSITIONS),
        ("stream_order_progress", ORDER_PROGRESS),
        ("stream_master_trips", EXPORTED_TRIPS),
    ],
)
def test_upserting_streams_store_each_key_once(
    spark, odd_tables, tmp_path, name, table
):
    for batch_index in range(NUM_BATCHES):
        write_batch(odd_tables, tmp_path, batch_index)
    pq.write_table(
        pq.read_table(fleet.table_path(odd_tables, fleet.ROUTES)),
        fleet.table_path(tmp_path, fleet.ROUTES),
    )
    JOBS[name](spark, tmp_path, tmp_path, Pace(files_per_batch=1))
    layer = Layer(spark, tmp_path, table.name)
    assert layer.version == NUM_BATCHES and set(
        to_multiset(layer.read(table).select(table.key)).values()
    ) == {1}


def test_incomplete_rows_are_quarantined_once(spark, tmp_path):
    rows = [
        make_trip_row(),
        make_trip_row(plate=None),
        make_repair_row(),
        make_repair_row(end=None),
    ]
    source = write_tables(tmp_path / "in", fleet_master=rows)
    for job, table, reason in [
        (stream_master_trips, EXPORTED_TRIPS, "plate is missing"),
        (stream_master_tasks, EXPORTED_EXECUTIONS, "ended_at is missing"),
    ]:
        assert (
            job(spark, source, tmp_path).count()
            == job(spark, source, tmp_path).count()
            == 1
        )
        assert collect_sorted(
            Layer(spark, tmp_path, table.name).read(QUARANTINE), "reason"
        ) == [(reason,)]


def test_late_order_in_backdated_file_merges_sessions_without_rewriting_earlier_periods(
    spark, tmp_path
):
    input_dir = Path(fleet.table_path(tmp_path, fleet.WORK_ORDERS))
    input_dir.mkdir()

    def ingest_orders(mtime: int, *order_dates: str):
        path = input_dir / f"{mtime}.parquet"
        pq.write_table(
            make_arrow_table(
                fleet.WORK_ORDERS,
                [{"truck_id": 1, "ordered_at": day} for day in order_dates],
            ),
            path,
        )
        os.utime(path, (mtime, mtime))
        sessions = collect_sorted(
            stream_repair_spells(spark, tmp_path, tmp_path),
            "first_ordered_at",
            "order_count",
        )
        return sessions, set(Layer(spark, tmp_path, REPAIR_SESSIONS.name).parts())

    sessions, parts_before = ingest_orders(
        1_700_000_000, "2020-06-01", "2021-04-20", "2021-05-18"
    )
    assert len(sessions) == 3
    sessions, parts_after = ingest_orders(1_600_000_000, "2021-05-04")
    assert sessions == [(datetime(2020, 6, 1), 1), (datetime(2021, 4, 20), 3)]
    assert [int(part.name) // TRUCK_BUCKETS for part in parts_before & parts_after] == [
        20202
    ]


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_repair_spells", REPAIR_SESSIONS),
        ("stream_truck_position", TRUCK_POSITIONS),
        ("stream_order_progress", ORDER_PROGRESS),
    ],
)
def test_late_row_rewrites_small_fraction_of_table(
    spark, odd_tables, tmp_path, name, table
):
    write_batch(odd_tables, tmp_path, 0)
    pq.write_table(
        pq.read_table(fleet.table_path(odd_tables, fleet.ROUTES)),
        fleet.table_path(tmp_path, fleet.ROUTES),
    )
    JOBS[name](spark, tmp_path, tmp_path)
    layer_before = Layer(spark, tmp_path, table.name)
    for source_table in (fleet.TRIPS, fleet.WORK_ORDERS):
        table_dir = fleet.table_path(tmp_path, source_table)
        rows_with_foreign_keys = pq.read_table(
            table_dir, filters=[(fk.name, ">", 0) for fk in source_table.links]
        )
        pq.write_table(
            rows_with_foreign_keys.sort_by(source_table.columns[1])[:1],
            f"{table_dir}/late.parquet",
        )
    JOBS[name](spark, tmp_path, tmp_path)
    parts_after = set(Layer(spark, tmp_path, table.name).parts())
    assert parts_after - set(layer_before.parts())
    assert (
        layer_before.read(table, set(layer_before.parts()) - parts_after).count()
        <= layer_before.read(table).count() / 10
    )


def test_compaction_limits_part_count_and_skips_large_part(spark, tmp_path):
    layer = Layer(spark, tmp_path, "layer")
    totals = merging.MergedTable(
        layer, TRUCK_COSTS, F.lit(0), merging.make_aggregator(TRUCK_COSTS), max_pieces=3
    )

    def upsert_trucks(count: int) -> list:
        metric_exprs = (f"1 AS {column}" for column in TRUCK_COSTS.columns[1:])
        layer.publish(
            *totals.upsert(
                spark.range(count).selectExpr("id AS truck_id", *metric_exprs)
            )
        )
        return layer.parts()

    [large_part] = upsert_trucks(20_000)
    for _ in range(5):
        assert large_part in (parts := upsert_trucks(1)) and len(parts) <= 3
    assert collect_sorted(totals.read().filter("truck_id < 2"), "trip_count") == [
        (1,),
        (6,),
    ]


def test_no_costs_are_stored_for_unknown_trucks(spark, tmp_path):
    trips = [{"driver_id": 1, "truck_id": truck_id} for truck_id in (1, 2, None)]
    stream_trip_costs(
        spark,
        write_tables(tmp_path / "in", trips=trips, trucks=[{}], employees=[{}]),
        tmp_path,
    )
    assert collect_sorted(
        Layer(spark, tmp_path, TRUCK_COSTS.name).read(TRUCK_COSTS), "truck_id"
    ) == [(1,)]
