"""Test that input changes are detected in files, tables and views without rereading unchanged files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from haulhouse.plans.normalize.job import NORMALIZED, normalize
from haulhouse.plans.normalize.tables import ROUTE
from haulhouse.plans.star.reports import report_max_downtime
from haulhouse.plans.updates.growth import InputChanges
from haulhouse.sources.fleet import TRIPS, TRUCKS, Fleet, table_path
from haulhouse.sources.layer import Layer
from haulhouse.sources.master import MASTER
from tests.builders import append_table_file, make_trip_row
from tests.compare import collect_sorted


def test_only_new_and_rewritten_files_are_read(spark, tmp_path):
    input_dir = tmp_path / "it's in"

    def detect_changes(publish: bool = True) -> tuple[InputChanges, tuple]:
        layer = Layer(spark, tmp_path, "result")
        changes = InputChanges(Fleet.open(spark, input_dir), layer, [TRIPS, TRUCKS])
        if publish:
            layer.publish(**changes.marks)
        return changes, (
            changes.state(TRIPS),
            changes.only_appended,
            *changes.counts(TRIPS),
        )

    first_batch = [{"trip_id": 1, "truck_id": 1}, {"trip_id": 2, "truck_id": 1}]
    second_batch = [{"trip_id": 3, "truck_id": 2}]
    append_table_file(input_dir, TRUCKS, "a.parquet", [{"truck_id": 1}])
    append_table_file(input_dir, TRIPS, "a.parquet", first_batch)
    second_file = append_table_file(input_dir, TRIPS, "b.parquet", second_batch)
    assert detect_changes()[1] == ("new", False, 3, 3, 3)

    append_table_file(input_dir, TRUCKS, "b.parquet", [{"truck_id": 2}])
    append_table_file(input_dir, TRIPS, "c.parquet", [{"trip_id": 9}])
    assert detect_changes(publish=False)[1] == ("appended", True, 4, 1, 1)
    changes, retry_summary = detect_changes()
    assert retry_summary == ("appended", True, 4, 1, 0)
    assert collect_sorted(
        changes.new_rows(TRIPS).union(changes.with_new_parent(TRIPS)), "trip_id"
    ) == [(3,), (9,)]

    second_file.unlink()
    append_table_file(
        input_dir, TRIPS, "a.parquet", [{"trip_id": 10}, *second_batch, *first_batch]
    )
    assert detect_changes()[1] == ("appended", True, 5, 1, 4)
    append_table_file(input_dir, TRIPS, "c.parquet", [{"trip_id": 9, "fuel_used": 2}])
    assert detect_changes()[1] == ("changed", False, 5, 0, 1)
    backfill_file = append_table_file(input_dir, TRIPS, "d.parquet", [{"trip_id": 5}])
    assert detect_changes()[1] == ("changed", False, 6, 0, 1)
    backfill_file.unlink()
    assert detect_changes()[1] == ("changed", False, 5, 0, 0)


@pytest.mark.parametrize("kind", ["table", "view"])
def test_resume_detects_changed_catalog_export(spark, tmp_path, kind):
    def resume_normalize() -> Layer:
        return normalize(
            Fleet.from_catalog(spark, database),
            Layer(spark, tmp_path, NORMALIZED),
            ["route"],
            resume=True,
        )

    def define_view(condition: str) -> None:
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.fleet_master AS SELECT * FROM {database}.lines WHERE {condition}"
        )

    database = f"exported_{kind}"
    new_route_row = make_trip_row() | {"recorrido_km": 77}
    table_dir = append_table_file(
        tmp_path / "in box", MASTER, "a.parquet", [make_trip_row()]
    ).parent
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/home'")
    spark.sql(
        f"CREATE TABLE {database}.{'lines' if kind == 'view' else MASTER.name} USING parquet LOCATION '{table_dir}'"
    )
    if kind == "view":
        append_table_file(
            table_dir.parent, MASTER, "b.parquet", [new_route_row, new_route_row]
        )
        define_view("recorrido_km = 200")
    assert resume_normalize().version == resume_normalize().version
    if kind == "view":
        define_view("true")
    else:
        append_table_file(table_dir.parent, MASTER, "b.parquet", [new_route_row])
    assert collect_sorted(resume_normalize().read(ROUTE), "km") == [(77,), (200,)]
    assert ("files" if kind == "table" else "rows") in Fleet.from_catalog(
        spark, database
    ).stamp(MASTER)
