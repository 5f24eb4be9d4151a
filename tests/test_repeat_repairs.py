"""Tests that repeat repair detection uses few shuffles and gives the same results with or without hot (truck, task) keys."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from haulhouse.analytics.maintenance import repeat_repairs
from haulhouse.crosscheck import render_sql
from tests.builders import write_tables
from tests.compare import assert_same_table, collect_sorted, run_sql
from tests.executed import executed_plan, get_metric, iter_plan_nodes

ORDERS = [{"order_id": i, "truck_id": 1, "workshop_id": i} for i in (1, 2, 3)]


def make_order_task(
    order_id: int | None,
    start_hour: int | None,
    end_hour: int | None,
    task_id: int | None = 1,
) -> dict:
    """Build an order task row with start and end times given as hour offsets from 2021-01-01."""
    started_at, ended_at = (
        None if hour is None else datetime(2021, 1, 1) + timedelta(hours=hour)
        for hour in (start_hour, end_hour)
    )
    return {
        "order_id": order_id,
        "task_id": task_id,
        "started_at": started_at,
        "ended_at": ended_at,
    }


@pytest.fixture(params=["ordinary", "hot"])
def either_way(request):
    if request.param == "hot":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_repairs_are_shuffled_once_for_order_join_and_once_for_window(
    unbroadcast, tmp_path
):
    tasks = [make_order_task(1 + i % 3, 1000 * i, 1000 * i + 1) for i in range(100)]
    plan = executed_plan(
        repeat_repairs(
            unbroadcast, write_tables(tmp_path, order_tasks=tasks, work_orders=ORDERS)
        )
    )
    shuffled_row_counts = [
        get_metric(node, "shuffleRecordsWritten")
        for node in iter_plan_nodes(plan)
        if node.nodeName() == "Exchange"
    ]
    assert sorted(shuffled_row_counts) == [3, 3, 100, 100]


def test_hot_truck_task_key_avoids_single_window_partition(
    unbroadcast, tmp_path, split_hot_keys
):
    tasks = [make_order_task(1 + i % 3, i, i) for i in range(100)]
    plan = executed_plan(
        repeat_repairs(
            unbroadcast, write_tables(tmp_path, order_tasks=tasks, work_orders=ORDERS)
        )
    )
    window_row_counts = [
        get_metric(node, "numOutputRows")
        for node in iter_plan_nodes(plan)
        if node.nodeName() == "Generate"
    ]
    # Only the first and last start per order and bucket: 2 starts x 3 orders x 2 buckets.
    assert sorted(window_row_counts) == [0, 12]


def test_repeat_requires_later_start_in_different_order_within_time_limit(
    spark, tmp_path, either_way
):
    tasks = [
        *[make_order_task(1, 0, 10), make_order_task(2, 10, 11)],
        *[
            make_order_task(1, 2000, 2010),
            make_order_task(1, 2020, 2800),
            make_order_task(1, 2030, 2800),
            make_order_task(2, 2730, 2740),
        ],
        *[make_order_task(3, 5000, 5010), make_order_task(2, 5731, 5740)],
    ]
    result_df = repeat_repairs(
        spark, write_tables(tmp_path, order_tasks=tasks, work_orders=ORDERS)
    )
    assert collect_sorted(
        result_df, "workshop_id", "execution_count", "repeated_count"
    ) == [(1, 4, 1), (2, 3, 0), (3, 1, 0)]


def test_work_orders_with_duplicate_id_count_as_separate_orders(
    spark, tmp_path, either_way
):
    tasks = [
        make_order_task(order_id, start, start + 1, task_id=order_id)
        for order_id in (1, 2)
        for start in (0, 10)
    ]
    result_df = repeat_repairs(
        spark,
        write_tables(tmp_path, order_tasks=tasks, work_orders=[*ORDERS, ORDERS[0]]),
    )
    assert collect_sorted(result_df) == [(1, 1, 4, 2, 0.5), (2, 2, 2, 0, 0.0)]


def test_matches_reference_sql_with_nulls_duplicate_ids_and_inverted_intervals(
    spark, tmp_path, either_way
):
    # Synthetic data: duplicate order task IDs, nulls in every column used, and end times before start times.
    random_choice = random.Random(1).choice
    hours = [None, *range(-1440, 7200, 240)]
    ids = [None, 1, 1, 1, 2, 3]
    orders = [
        {
            "order_id": order_id,
            "truck_id": random_choice(ids),
            "workshop_id": random_choice(ids),
        }
        for order_id in (None, *range(20))
    ]
    tasks = [
        make_order_task(
            random_choice([None, *range(22)]),
            random_choice(hours),
            random_choice(hours),
            random_choice(ids),
        )
        for _ in range(150)
    ]
    source = write_tables(
        tmp_path,
        order_tasks=[task | {"order_task_id": 1} for task in tasks],
        work_orders=orders,
    )
    assert_same_table(
        repeat_repairs(spark, source).toArrow(),
        run_sql(source, render_sql("repeat_repairs")),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert repeat_repairs(spark, write_tables(tmp_path)).isEmpty()
