"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

import math

import pytest

from haulhouse.analytics.route_sketches import (
    ROUTE_SKETCHES,
    approx_route_reach,
    approx_trip_duration,
    estimate_reach,
    sketch_routes,
)
from haulhouse.quality import export_profile
from haulhouse.sources.fleet import Fleet
from haulhouse.sources.layer import Layer
from haulhouse.sources.master import MASTER
from tests.builders import write_tables
from tests.compare import to_multiset, run_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request, data_root, odd_tables, tmp_path):
    return {"sample": data_root / "sf0.1", "odd": odd_tables}.get(
        request.param
    ) or write_tables(tmp_path)


@pytest.fixture
def export_in_pieces(spark, tables, monkeypatch) -> Fleet:
    """Repartition the export and lower the merge fan-in so both merge levels combine multiple sketches."""
    monkeypatch.setattr(export_profile, "SKETCHES_PER_MERGE", 2)
    fleet = Fleet.open(spark, tables)
    return fleet.replacing(fleet_master=fleet.master.repartition(6))


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_approx_distinct_counts_are_within_tolerance(spark, tables, export_in_pieces):
    [non_null_counts] = run_sql(
        tables, "SELECT count(COLUMNS(*)) FROM fleet_master"
    ).to_pylist()
    [distinct_counts] = run_sql(
        tables, "SELECT count(DISTINCT COLUMNS(*)) FROM fleet_master"
    ).to_pylist()
    profile = export_profile.approx_master_profile(spark, export_in_pieces).collect()
    assert sorted(row.column_name for row in profile) == sorted(MASTER.columns)
    for column, non_null_count, estimate in profile:
        assert non_null_count == non_null_counts[column] >= estimate and is_close(
            estimate, distinct_counts[column]
        ), column


def test_approx_hot_keys_finds_frequent_values(spark, tables, export_in_pieces):
    columns = ", ".join(
        f"{name}::VARCHAR AS {name}" for name in export_profile.KEY_COLUMNS
    )
    exact_sql = f"""
        SELECT name, value, count(*), (sum(count(*)) OVER (PARTITION BY name))::BIGINT
        FROM (SELECT {columns} FROM fleet_master) UNPIVOT (value FOR name IN (COLUMNS(*)))
        GROUP BY name, value"""
    hot_keys = {
        row[:2]: row[2:]
        for row in export_profile.approx_hot_keys(spark, export_in_pieces).collect()
    }
    for column, value, count, total in to_multiset(run_sql(tables, exact_sql)):
        if (column, value) in hot_keys:
            non_null_count, estimate = hot_keys.pop((column, value))
            assert (
                non_null_count == total
                and count >= 0.01 * total
                and abs(estimate - count) <= 0.005 * total
            )
        else:
            assert count < 0.02 * total
    assert not hot_keys


def test_route_reach_from_stored_and_new_sketches(spark, tables, tmp_path):
    exact_sql = """
        SELECT route_id, coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT truck_id), count(DISTINCT driver_id)
        FROM (SELECT *, year(ended_at) AS year FROM trips WHERE route_id IS NOT NULL)
        GROUP BY route_id, ROLLUP (year)"""
    expected = {row[:3]: row[3:] for row in to_multiset(run_sql(tables, exact_sql))}
    fleet = Fleet.open(spark, tables)
    approx_route_reach(
        spark, fleet.replacing(trips=fleet.trips.filter("trip_id <= 300")), tmp_path
    )
    stored_df = Layer(spark, tmp_path, "sketches").read(ROUTE_SKETCHES)
    combined_df = estimate_reach(
        stored_df.union(sketch_routes(fleet.trips.filter("trip_id > 300")))
    )
    for result_df in (approx_route_reach(spark, tables), combined_df):
        actual = {row[:3]: row[3:] for row in result_df.collect()}
        assert actual.keys() == expected.keys()
        assert all(
            is_close(*pair)
            for key in actual
            for pair in zip(actual[key], expected[key])
        )


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    exact_sql = """
        SELECT route_id, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) // 1000000)) AS seconds
        FROM trips WHERE route_id IS NOT NULL AND ended_at > started_at GROUP BY ALL"""
    durations = {
        row["route_id"]: row["seconds"]
        for row in run_sql(tables, exact_sql).to_pylist()
    }
    for route_id, count, *estimates in approx_trip_duration(spark, tables).collect():
        seconds = durations.pop(route_id)
        assert count == len(seconds) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in seconds[min_rank - 1 : max_rank]
    assert not durations
