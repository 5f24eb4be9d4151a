"""Tests for the star schema build output and edge cases of its business rules."""

from __future__ import annotations

import re

import pytest
from haulhouse.plans.star import tables as t
from haulhouse.plans.star.loads import Star
from haulhouse.sources.fleet import Fleet
from tests.builders import write_tables
from tests.compare import collect_sorted

REFERENCE_TABLES = {
    "truck_models": [{"brand": "B1"}],
    "trucks": [{"model_id": 1}],
    "routes": [{}],
    "employees": [{"born_at": "1990-01-01"}],
}


def make_trip(**overrides) -> dict:
    return (
        dict(
            started_at="2021-01-05",
            ended_at="2021-01-06",
            driver_id=1,
            route_id=1,
            truck_id=1,
        )
        | overrides
    )


@pytest.fixture
def trip_fact(spark, tmp_path):
    return lambda **tables: Star(
        spark, Fleet.open(spark, write_tables(tmp_path, **REFERENCE_TABLES | tables))
    ).read(t.FACT_TRIP)


def test_trip_fact_includes_only_drivers_aged_18_to_50(trip_fact):
    ages = [17, 18, 30, 31, 50, 51]
    fact_df = trip_fact(
        employees=[
            {"employee_id": age, "born_at": f"{2021 - age}-12-31"} for age in ages
        ],
        trips=[make_trip(driver_id=age, fuel_used=age) for age in ages],
    )
    assert collect_sorted(fact_df, "age_band", "fuel_cost") == [
        ("18-30", 4800),
        ("31-50", 8100),
    ]


def test_period_ends_at_start_of_its_last_day(trip_fact):
    end_times = ["2021-04-30 00:00", "2021-04-30 00:00:00.000001", "2021-05-01 00:00"]
    fact_df = trip_fact(
        trips=[
            make_trip(ended_at=end_time, fuel_used=10**i)
            for i, end_time in enumerate(end_times)
        ]
    )
    assert collect_sorted(fact_df, "fuel_cost") == [(100,)]


def test_revenue_counts_max_route_price_of_trips_with_packages_once(trip_fact):
    fact_df = trip_fact(
        routes=[{}, {}],
        trips=[
            *(make_trip(route_price=price) for price in (100, 200, 200, 300)),
            make_trip(route_id=2),
        ],
        trip_packages=[{"trip_id": i, "unit_price": i} for i in (1, 2, 3)],
    )
    assert collect_sorted(fact_df, "route_id", "revenue") == [(1, 200 + 2 + 3), (2, 0)]
