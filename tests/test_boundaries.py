"""Boundary-condition tests for the analysis jobs, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from haulhouse.jobs import JOBS
from tests.builders import write_tables
from tests.compare import collect_sorted


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, **tables: collect_sorted(
        JOBS[job](spark, write_tables(tmp_path, **tables))
    )


def day(day_of_month: int) -> datetime:
    return datetime(2021, 1, day_of_month)


def test_reverted_price_starts_new_history_interval(result):
    daily_prices = [(1, 10), (2, 10), (3, 20), (3, 10), (4, 10)]
    trips = [
        {"route_id": 7, "started_at": day(n), "route_price": price}
        for n, price in daily_prices
    ]
    assert result("route_price_history", trips=[*trips, {}]) == [
        (7, 1, 10, day(1), day(3), 2),
        (7, 2, 20, day(3), day(3), 1),
        (7, 3, 10, day(3), None, 2),
    ]


def test_trip_is_assigned_to_first_order_at_or_after_its_end(result):
    orders = [{"truck_id": 1, "ordered_at": day(n)} for n in (5, 5, 9)]
    trip_ends = [(4, 1), (5, 1), (6, 1), (7, 99), (10, 1)]
    trips = [
        {"truck_id": 1, "ended_at": day(n), "route_id": route_id}
        for n, route_id in trip_ends
    ]
    actual = result(
        "km_between_orders", work_orders=orders, trips=trips, routes=[{"km": 100}]
    )
    assert actual == [(1, 1, None, 2, 200), (2, 1, 1, 0, 0), (3, 1, 2, 2, 100)]


def test_outlier_is_strictly_above_one_and_a_half_times_lower_median(result):
    trips = [
        {"truck_id": 1, "route_id": 1, "fuel_used": litres}
        for litres in (0, 1, 2, 100, 140, 150, 151)
    ]
    actual = result(
        "fuel_outliers", trips=trips, routes=[{"km": 1000}], trucks=[{"model_id": 4}]
    )
    assert actual == [(7, 1, 4, 151, 100)]


def test_daily_load_includes_both_endpoints_and_skips_inverted_intervals(result):
    intervals = [(1, 2, 5), (2, 2, None), (3, 2, 6)]
    tasks = [
        dict(
            order_id=1,
            started_at=day(start),
            ended_at=day(end),
            mechanic_id=mechanic_id,
        )
        for start, end, mechanic_id in intervals
    ]
    actual = result(
        "workshop_daily_load",
        order_tasks=tasks,
        work_orders=[{"workshop_id": 8, "truck_id": 1}],
    )
    assert actual == [
        (8, date(2021, 1, 1), 1, 0, 1, 1),
        (8, date(2021, 1, 2), 2, 2, 1, 1),
    ]


@pytest.mark.parametrize(
    "on_time, expected", [(7, (10, 2, 1.1, 3)), (6, (9, 2, 11 / 9, 9))]
)
def test_p90_delay_is_not_interpolated(result, on_time, expected):
    tasks = [
        dict(order_id=1, planned_at=day(2), started_at=day(2 + delay))
        for delay in [-1, 3, 9] + [0] * on_time
    ]
    assert result(
        "start_delay", order_tasks=tasks, work_orders=[{"workshop_id": 8}]
    ) == [(8, 2021, "1Q", *expected)]


def test_bundle_requires_one_percent_minimum_support(result):
    baskets = [[2, 10, 10, 30]] * 3 + [[4, 5]] * 2 + [[6]] * 295
    tasks = [
        {"order_id": order_id, "task_id": task_id}
        for order_id, basket in enumerate(baskets)
        for task_id in basket
    ]
    bundles = [("10,30", 2), ("2,10", 2), ("2,10,30", 3), ("2,30", 2)]
    assert result("task_bundles", order_tasks=tasks) == [
        (*bundle, 3, 0.01) for bundle in bundles
    ]


def test_rollup_distinguishes_null_model_group_from_subtotal(result):
    trips = [
        dict(truck_id=truck_id, route_id=1, driver_id=1, route_price=price)
        for truck_id, price in [(1, 300), (2, 50)]
    ]
    tables = dict(
        truck_models=[{"brand": "B"}],
        trucks=[{"model_id": 1}, {}],
        routes=[{}],
        employees=[{}],
    )
    assert result("fleet_rollup", trips=trips, **tables) == [
        (1990, "brand", None, None, 1, 50, 100, 0, -50),
        (1990, "brand", "B", None, 1, 300, 100, 0, 200),
        (1990, "fleet", None, None, 2, 350, 200, 0, 150),
        (1990, "model", None, None, 1, 50, 100, 0, -50),
        (1990, "model", "B", 1, 1, 300, 100, 0, 200),
    ]


def test_coverage_reports_first_exclusion_reason_per_trip(result):
    trip = dict(started_at=day(1), ended_at=day(2), truck_id=1, driver_id=1, route_id=1)
    overrides = [
        {},
        {"driver_id": 2},
        {"ended_at": "2021-04-30 00:01"},
        {"ended_at": "2021-08-31 00:01"},
    ]
    overrides += [{"route_id": 9}, {"driver_id": None}, {"truck_id": 2}]
    tables = dict(
        truck_models=[{"brand": "B"}], trucks=[{"model_id": 1}, {}], routes=[{}]
    )
    employees = [{"born_at": "1971-12-31"}, {"born_at": "1970-12-31"}]
    actual = result(
        "star_coverage",
        trips=[trip := trip | override for override in overrides],
        employees=employees,
        **tables,
    )
    outcomes = [
        "counted",
        "no_age_band",
        "last_day",
        "no_period",
        "no_dimension",
        "no_employee",
        "no_truck",
    ]
    assert actual == [("trips", outcome, 1) for outcome in sorted(outcomes)]
