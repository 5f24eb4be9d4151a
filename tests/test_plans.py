"""Tests for scans, broadcasts and skew join handling in physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.analytics.irregularities import trip_load_factor
from haulhouse.operators.skew import splittable
from haulhouse.plans.star.corrected_reports import report_truck_profit_corrected
from haulhouse.plans.star.reports import (
    report_maintenance_cost,
    report_max_downtime,
    report_truck_profit,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables, with auto-broadcast off and 4 KB skew and partition size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_export_scan_uses_column_pruning_and_predicate_pushdown(
    spark, odd_tables, plan_of
):
    plan = plan_of(trip_load_factor(spark, odd_tables))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 6
    assert re.search(r"PushedFilters: .*IsNotNull\(viaje_fecha_inicio\)", plan)


@pytest.mark.parametrize(
    "report, scans", [(report_max_downtime, 2), (report_maintenance_cost, 1)]
)
def test_downtime_is_computed_only_for_downtime_report(
    spark, odd_tables, plan_of, report, scans
):
    assert plan_of(report(spark, odd_tables)).count("order_tasks.parquet") == scans


def test_only_calendar_is_broadcast_when_auto_broadcast_is_disabled(
    large, odd_tables, plan_of
):
    assert "Broadcast" not in plan_of(report_truck_profit_corrected(large, odd_tables))
    plan = plan_of(report_truck_profit(large, odd_tables))
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan
    )
    assert broadcast_inputs and all(
        re.fullmatch(r"period_id#\w+", columns) for columns in broadcast_inputs
    )


@pytest.mark.parametrize(
    "prepare, is_split", [(lambda totals_df: totals_df, False), (splittable, True)]
)
def test_skew_join_splits_hot_key_only_when_aggregate_is_splittable(
    large, plan_of, prepare, is_split
):
    skewed_df = large.range(30_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id)")
    )
    joined_df = skewed_df.join(prepare(skewed_df.groupBy("key").count()), "key")
    assert joined_df.toArrow().num_rows == 30_000
    assert ("skew=true" in plan_of(joined_df)) == is_split
