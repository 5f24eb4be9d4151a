"""Tests for data quality checks on stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulhouse.quality import export_checks
from haulhouse.quality.export_checks import check_repeated_rows
from haulhouse.quality.integrity import (
    DANGLING_REFERENCES,
    QUALITY,
    check_foreign_keys,
    check_table_rules,
)
from haulhouse.sources.layer import Layer
from tests.builders import write_tables
from tests.compare import collect_sorted


def test_dangling_references_are_stored_and_overwritten_on_rerun(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        trucks=[{}],
        trips=[{"truck_id": 1}, {"truck_id": 8}, {"truck_id": None}],
    )
    for _ in range(2):
        summary_df = check_foreign_keys(spark, source, tmp_path)
    assert collect_sorted(summary_df.filter("NOT passed")) == [
        ("trips", "truck_id", 3, 1, 1, 1, False)
    ]
    assert collect_sorted(
        Layer(spark, tmp_path, QUALITY).read(DANGLING_REFERENCES)
    ) == [("trips", "truck_id", 2, 8)]


def test_violations_are_counted_for_each_rule_type(spark, tmp_path):
    source = write_tables(
        tmp_path,
        routes=[{"route_id": 5}, {"route_id": 5}, {"km": None}],
        workshops=[{"address": "é" * 255}, {"address": "é" * 256}],
        trips=[{"route_id": 5, "driver_id": 3, "truck_id": 9}, {"route_id": 4}],
    )
    assert collect_sorted(
        check_table_rules(spark, source).filter("NOT passed"),
        "table_name",
        "rule",
        "row_count",
    ) == [
        ("routes", "km is missing", 1),
        ("routes", "route_id is not unique", 2),
        ("trips", "driver_id has no parent", 1),
        ("trips", "route_id has no parent", 1),
        ("trips", "truck_id has no parent", 1),
        ("workshops", "address is over 255 characters", 1),
    ]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_rows_with_same_values_in_different_columns_are_not_duplicates(
    spark, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            export_checks, "fingerprint", lambda columns: F.xxhash64("camion_patente")
        )
    driver_names = [
        ("ab", None),
        (None, "ab"),
        ("ab", ""),
        ("a", "b"),
        ("b", "a"),
        (None, None),
        (None, None),
    ]
    rows = [
        {"chofer_nombre": first_name, "chofer_apellido": last_name}
        for first_name, last_name in driver_names
    ]
    assert collect_sorted(
        check_repeated_rows(spark, write_tables(tmp_path, fleet_master=rows))
    ) == [("other", 7, 1, 2, 0)]
