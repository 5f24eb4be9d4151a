"""Test that models beat a naive baseline on holdout data, avoid data leakage, and handle edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulhouse.models.forecast import forecast_city_departures
from haulhouse.models.predictions import (
    predict_task_overrun,
    predict_trip_fuel,
    score_task_overrun,
    score_trip_fuel,
)
from haulhouse.models.segments import FEATURES, truck_segments
from haulhouse.sources.fleet import Fleet
from haulhouse.sources.layer import Layer
from tests.builders import write_tables
from tests.compare import assert_same_table, to_multiset, collect_sorted, run_sql

TRIP_FUEL_SQL = """
    SELECT trip_id, fuel_used, km, started_at < '2023-07-01' AS past
    FROM trips JOIN routes USING (route_id) JOIN trucks USING (truck_id) WHERE fuel_used > 0 AND km > 0"""
TASK_DURATIONS_SQL = """
    SELECT order_task_id, ended_at::DATE - started_at::DATE > estimated_days AS overran,
           greatest(planned_at, ended_at) < '2023-07-01' AS past, planned_at >= '2023-07-01' AS later
    FROM order_tasks JOIN work_orders USING (order_id) JOIN repair_tasks USING (task_id)"""
TRUCK_USAGE_SQL = """
    SELECT truck_id, count(*) AS trip_count, avg(km) AS mean_km, 100 * sum(fuel_used) / sum(km) AS litres_per_100km
    FROM trips JOIN routes USING (route_id) JOIN trucks USING (truck_id) WHERE km > 0 GROUP BY ALL"""
DAILY_CITY_TRAFFIC_SQL = """
    WITH moves AS (SELECT origin_city AS city, started_at::DATE AS day FROM trips JOIN routes USING (route_id))
    SELECT *, (SELECT count(*) FROM moves WHERE city = cities.city AND day = forecast_date) AS departures
    FROM (SELECT city, count(*) FILTER (day >= DATE '2023-12-04' - 364) / 364 AS baseline,
                 DATE '2023-12-04' + unnest(range(28))::INT AS forecast_date
          FROM moves WHERE day < '2023-12-04' GROUP BY city) AS cities"""


def join_with_expected(result_df, expected):
    """Join the result to the expected rows on all shared columns, asserting that the rows match."""
    actual = result_df.toArrow().to_pandas()
    joined = actual.merge(expected)
    assert len(actual) == len(joined) == len(expected) > 0
    return joined


def fuel_error_ratio(spark, tables) -> float:
    trips = run_sql(tables, TRIP_FUEL_SQL).to_pandas()
    train = trips[trips.past]
    holdout = join_with_expected(predict_trip_fuel(spark, tables), trips[~trips.past])
    assert (
        np.isfinite(holdout.predicted_fuel).all()
        and (holdout.predicted_fuel >= 0).all()
    )
    baseline = holdout.km * (train.fuel_used.sum() / train.km.sum())
    return (holdout.predicted_fuel - holdout.fuel_used).abs().mean() / (
        baseline - holdout.fuel_used
    ).abs().mean()


def overrun_error_ratio(spark, tables) -> float:
    tasks = run_sql(tables, TASK_DURATIONS_SQL).to_pandas()
    holdout = join_with_expected(
        predict_task_overrun(spark, tables), tasks[tasks.later]
    )
    assert holdout.overrun_probability.between(0, 1).all()
    baseline = tasks[tasks.past].overran.mean()
    return ((holdout.overrun_probability - holdout.overran) ** 2).mean() / (
        (baseline - holdout.overran) ** 2
    ).mean()


def forecast_error_ratio(spark, tables) -> float:
    holdout = join_with_expected(
        forecast_city_departures(spark, tables),
        run_sql(tables, DAILY_CITY_TRAFFIC_SQL).to_pandas(),
    )
    assert np.isfinite(holdout.forecast).all() and (holdout.forecast >= 0).all()
    return ((holdout.forecast - holdout.departures) ** 2).mean() / (
        (holdout.baseline - holdout.departures) ** 2
    ).mean()


def segment_spread_ratio(spark, tables) -> float:
    result = truck_segments(spark, tables).toArrow()
    assert_same_table(result.drop_columns("segment"), run_sql(tables, TRUCK_USAGE_SQL))
    trucks = result.to_pandas()
    assert trucks.segment.between(0, 3).all()
    features = trucks[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    return (
        (scaled - scaled.groupby(trucks.segment).transform("mean")) ** 2
    ).sum().sum() / (scaled**2).sum().sum()


@pytest.mark.parametrize(
    "ratio, scale, at_most",
    [
        (fuel_error_ratio, "sf0.01", 0.6),
        (fuel_error_ratio, "sf0.1", 0.6),
        (overrun_error_ratio, "sf0.01", 0.9),
        (overrun_error_ratio, "sf0.1", 0.9),
        (forecast_error_ratio, "sf0.1", 0.9),
        (segment_spread_ratio, "sf0.001", 0.65),
        (segment_spread_ratio, "sf0.01", 0.65),
        (segment_spread_ratio, "sf0.1", 0.65),
    ],
)
def test_model_beats_baseline(spark, data_root, ratio, scale, at_most):
    assert ratio(spark, data_root / scale) <= at_most


@pytest.mark.parametrize(
    "ratio",
    [fuel_error_ratio, overrun_error_ratio, forecast_error_ratio, segment_spread_ratio],
)
def test_edge_case_rows_get_valid_predictions(spark, odd_tables, ratio):
    assert np.isfinite(ratio(spark, odd_tables))


@pytest.mark.parametrize(
    "job",
    [predict_trip_fuel, predict_task_overrun, forecast_city_departures, truck_segments],
)
def test_empty_input_produces_empty_output(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "job, table, column, changed, outcome",
    [
        (
            predict_trip_fuel,
            "trips",
            "fuel_used",
            "IF(started_at < '2023-07-01', fuel_used, int(sign(fuel_used)))",
            1,
        ),
        (
            predict_task_overrun,
            "order_tasks",
            "ended_at",
            "IF(planned_at < '2023-07-01', ended_at, started_at)",
            1,
        ),
        (
            forecast_city_departures,
            "trips",
            "route_id",
            "IF(started_at < '2023-12-04', route_id, NULL)",
            2,
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_tables, job, table, column, changed, outcome
):
    fleet = Fleet.open(spark, odd_tables)
    altered_fleet = fleet.replacing(
        **{table: getattr(fleet, table).withColumn(column, F.expr(changed))}
    )
    original_df = job(spark, fleet)
    altered_df = job(spark, altered_fleet)
    assert to_multiset(original_df.drop(original_df.columns[outcome])) == to_multiset(
        altered_df.drop(altered_df.columns[outcome])
    )


@pytest.mark.parametrize(
    "train, score, name",
    [
        (predict_trip_fuel, score_trip_fuel, "fuel_model"),
        (predict_task_overrun, score_task_overrun, "overrun_model"),
    ],
)
def test_saved_model_reproduces_predictions(
    spark, odd_tables, tmp_path, train, score, name
):
    predictions = to_multiset(train(spark, odd_tables, tmp_path))
    assert predictions and predictions <= to_multiset(
        score(Fleet.open(spark, odd_tables), Layer(spark, tmp_path, name))
    )


def test_predictions_are_null_without_training_data_and_identical_trucks_share_segment(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        trucks=[{}, {}, {}],
        routes=[{}],
        trips=[
            {"started_at": "2023-07-01", "route_id": 1, "truck_id": truck_id}
            for truck_id in (1, 2, 3, 3)
        ],
        repair_tasks=[{}],
        work_orders=[{}],
        order_tasks=[{"planned_at": "2023-07-01", "order_id": 1, "task_id": 1}],
    )
    assert (
        collect_sorted(predict_trip_fuel(spark, source), "predicted_fuel")
        == [(None,)] * 4
    )
    assert collect_sorted(predict_task_overrun(spark, source)) == [(1, False, None)]
    segments = dict(
        collect_sorted(truck_segments(spark, source), "truck_id", "segment")
    )
    assert segments[1] == segments[2] != segments[3]


def test_overrun_probabilities_stay_calibrated_under_class_imbalance(spark, tmp_path):
    def make_tasks(task_id: int, count: int, **overrides) -> list[dict]:
        return [{"order_id": 1, "task_id": task_id} | overrides] * count

    train = (
        make_tasks(1, 150, ended_at="1990-02-01")
        + make_tasks(1, 350)
        + make_tasks(2, 9500)
    )
    holdout = make_tasks(1, 1, planned_at="2023-07-01") + make_tasks(
        2, 1, planned_at="2023-07-01"
    )
    source = write_tables(
        tmp_path, repair_tasks=[{}, {}], work_orders=[{}], order_tasks=train + holdout
    )
    assert [
        row[2] for row in collect_sorted(predict_task_overrun(spark, source))
    ] == pytest.approx([0.3, 0], abs=0.01)
