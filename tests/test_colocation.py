"""Bucketing by join key and partitioning by period give the same results with fewer shuffles and file reads."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from haulhouse.crosscheck import render_sql
from haulhouse.functions.periods import with_year_and_period
from haulhouse.plans.colocation import COLOCATED, colocate_tables
from haulhouse.plans.star.corrected_reports import report_truck_profit_corrected
from haulhouse.plans.star.period_accounts import period_accounts
from haulhouse.plans.star.reports import report_truck_profit
from haulhouse.plans.star.tables import FACT_MAINTENANCE_CORRECTED
from haulhouse.plans.updates.facts import MAINTENANCE_PERIODS, refresh_maintenance_fact
from haulhouse.sources.fleet import Fleet
from haulhouse.sources.layer import Layer
from tests.builders import write_tables
from tests.compare import assert_same_table, collect_sorted, run_sql
from tests.executed import executed_plan, iter_plan_nodes


@pytest.fixture(scope="module")
def reader(spark, odd_tables, tmp_path_factory):
    """Write the co-located tables and return a new session with auto-broadcast joins and AQE disabled."""
    colocate_tables(
        spark, odd_tables, tmp_path_factory.mktemp("warehouse"), "colocated"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("report", [report_truck_profit, report_truck_profit_corrected])
def test_bucketed_trip_and_order_joins_avoid_shuffle(reader, odd_tables, report):
    profits = report(reader, Fleet.from_catalog(reader, "colocated"))
    joins = [
        node
        for node in iter_plan_nodes(executed_plan(profits))
        if node.nodeName() == "SortMergeJoin"
    ]
    for join_key in ("trip_id", "order_id"):
        [join] = (
            join
            for join in joins
            if join.leftKeys().mkString().startswith(f"{join_key}#")
        )
        assert "Exchange" not in [node.nodeName() for node in iter_plan_nodes(join)]
    assert_same_table(
        profits.toArrow(), run_sql(odd_tables, render_sql(report.__name__))
    )


def test_skewed_key_is_not_bucketed_and_rerun_rewrites_only_changed_pair(
    spark, tmp_path
):
    def colocate(source) -> Layer:
        colocate_tables(spark, source, tmp_path, "measured", rows_per_bucket=40)
        return Layer(spark, tmp_path, COLOCATED)

    packages = [{"trip_id": trip_id} for trip_id in range(500)]
    tasks = [{"order_id": 1}] * 200
    input_dir = write_tables(
        tmp_path / "in", trips=[{}] * 500, trip_packages=packages, order_tasks=tasks
    )
    fleet = Fleet.open(spark, input_dir)
    initial_layer = colocate(input_dir)
    assert initial_layer.marks["buckets"] == {"trip_id": 32, "order_id": 0}
    updated_layer = colocate(
        fleet.replacing(order_tasks=fleet.order_tasks.filter("order_task_id < 10"))
    )
    assert updated_layer.marks["buckets"] == {"trip_id": 32, "order_id": 8}
    assert {
        part.table for part in set(updated_layer.parts()) - set(initial_layer.parts())
    } == {"work_orders", "order_tasks"}
    assert spark.table("measured.order_tasks").count() == 9


def test_period_refresh_prunes_other_task_partitions(spark, tmp_path):
    def make_task(day: str) -> dict:
        return dict(order_id=1, task_id=1, mechanic_id=1, started_at=day, ended_at=day)

    parent_tables = dict.fromkeys(
        ["trucks", "workshops", "employees", "repair_tasks"], [{}]
    )
    orders = [{"truck_id": 1, "workshop_id": 1}]
    tasks = [make_task("2021-01-05"), make_task("2021-06-05")]
    source = write_tables(
        tmp_path / "in", **parent_tables, work_orders=orders, order_tasks=tasks
    )
    colocate_tables(spark, source, tmp_path, "growing")
    refresh_maintenance_fact(spark, Fleet.from_catalog(spark, "growing"), tmp_path)

    # Corrupt the first period's file, preserving its size and mtime, so that any read of it fails.
    [file] = Path(tmp_path, COLOCATED, "order_tasks").glob(
        "*/end_period_id=20211/*.parquet"
    )
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    start = "TIMESTAMP_NTZ '2021-07-01'"
    end = "TIMESTAMP_NTZ '2021-07-04'"
    spark.sql(f"INSERT INTO growing.work_orders VALUES (2, {start}, 1, 1, NULL)")
    spark.sql(
        f"INSERT INTO growing.order_tasks VALUES (3, {start}, {start}, {end}, 2, 1, 1, 20212)"
    )
    summary = refresh_maintenance_fact(
        spark, Fleet.from_catalog(spark, "growing"), tmp_path
    )
    assert collect_sorted(summary, "period", "rebuilt") == [("1Q", False), ("2Q", True)]
    fact = with_year_and_period(
        Layer(spark, tmp_path, MAINTENANCE_PERIODS).read(FACT_MAINTENANCE_CORRECTED)
    )
    assert collect_sorted(fact, "period", "execution_count", "downtime_days") == [
        ("1Q", 1, 0),
        ("2Q", 2, 3),
    ]
