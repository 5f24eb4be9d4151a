"""Tests that published tables, views and the lookup function resolve by name from another Spark session."""

from __future__ import annotations

import pytest
from haulhouse.plans.catalog import (
    MASTER_TABLES,
    publish_master_tables,
    publish_material_lookup,
    publish_warehouse,
)
from haulhouse.plans.loading import LoadError
from haulhouse.sources.database import Database, TableLayout, NameTaken, ExternalTable
from haulhouse.sources.layer import Layer
from haulhouse.sources.schema import Field, table
from tests.builders import make_repair_row, make_trip_row, write_tables
from tests.compare import collect_sorted


def test_material_lookup_reads_latest_published_fact_table(spark, tmp_path):
    def publish_and_query(*quantities: int | None) -> tuple:
        source = write_tables(
            tmp_path / "in",
            **dict.fromkeys(["employees", "repair_tasks"], [{}]),
            workshops=[{}, {}],
            truck_models=[{"brand": "B1"}],
            trucks=[{"model_id": 1}],
            trips=[{"started_at": "2020-01-05"}],
            task_materials=[
                dict(task_id=1, material_id=n, quantity=q)
                for n, q in enumerate(quantities, 7)
            ],
            work_orders=[{"truck_id": 1, "workshop_id": 1}],
            order_tasks=[
                dict(
                    order_id=1,
                    task_id=1,
                    mechanic_id=1,
                    started_at="2020-01-05",
                    ended_at="2020-01-06",
                )
            ],
        )
        publish_material_lookup(spark, source, tmp_path, "lookup")
        write_tables(source)
        lookup_args = [
            "0, 1",
            "1, 1",
            "2, 1",
            "3, 1",
            "-1, 1",
            "NULL, 1",
            "0, 2",
            "0, 99",
            "0, NULL",
        ]
        return tuple(
            spark.newSession()
            .sql(
                f"SELECT {', '.join(f'lookup.nth_material({args})' for args in lookup_args)}"
            )
            .first()
        )

    assert publish_and_query(None, 2, 2) == (8, 9, 7, *[None] * 6)
    assert publish_and_query(5, 6) == (8, 7, *[None] * 7)


def test_master_tables_are_queryable_by_name_and_replaced_atomically(spark, tmp_path):
    def publish(rows: list[dict], **options) -> None:
        publish_master_tables(
            spark,
            write_tables(tmp_path / "in", fleet_master=rows),
            tmp_path,
            "export",
            **options,
        )

    def query_trips(plate: str) -> list[tuple]:
        from_clause = "export.trip JOIN export.truck USING (truck_id) JOIN export.employee ON employee_id = driver_id"
        return collect_sorted(
            spark.newSession().sql(
                f"SELECT last_name, fuel_used FROM {from_clause} WHERE plate = '{plate}'"
            )
        )

    publish([make_trip_row(), make_trip_row(end=None), make_repair_row()])
    reader_session = spark.newSession()
    for table_def in MASTER_TABLES:
        assert reader_session.table(f"export.{table_def.name}").dtypes == [
            (f.name, f.type) for f in table_def.fields
        ]
    with pytest.raises(LoadError):
        publish([make_trip_row() | {"recorrido_km": None}], strict=True)
    assert (query_trips("A"), query_trips("A ")) == ([("Last 1", 5)], [])
    assert not any(
        "/truck/" in path
        for path in Layer(spark, tmp_path, "published_loads").leftovers()
    )

    publish([make_trip_row(plate="B ", fuel=6)], ignore_padding=True)
    assert (query_trips("A"), query_trips("B"), query_trips("B   ")) == (
        [],
        [("Last 1", 6)],
        [("Last 1", 6)],
    )
    assert any(
        "/truck/" in path
        for path in Layer(spark, tmp_path, "published_loads").leftovers()
    )
    reader_session = spark.newSession()
    assert (
        reader_session.table("export.work_order").isEmpty()
        and reader_session.sql("SHOW TABLES IN export").count() == 18
    )
    assert dict(reader_session.table("export.load_audit").collect()).items() >= {
        ("driver", 1),
        ("mechanic", 0),
    }


def test_register_removes_stale_partitions_and_never_drops_managed_tables(
    spark, tmp_path
):
    def write_external_table(name: str, *partition_values: int) -> ExternalTable:
        location = f"{tmp_path}/{name}-{len(partition_values)}"
        database.write(
            spark.range(1).selectExpr(
                "id", f"explode(array{partition_values}) AS group"
            ),
            location,
            layout,
        )
        return ExternalTable(
            table(name, Field("id", "bigint"), Field("group", "int")), location, layout
        )

    database = Database(spark, "registered")
    layout = TableLayout(["group"], "id", 2)
    database.create(f"{tmp_path}/home")
    database.register([write_external_table("mine", 1, 2, 3)])
    database.register([write_external_table("mine", 3, 4)])
    spark.range(5).write.saveAsTable("registered.theirs")
    with pytest.raises(NameTaken, match="theirs"):
        database.register(
            [
                write_external_table("mine", 5, 6, 7, 8),
                write_external_table("theirs", 1, 2),
            ]
        )
    assert (
        collect_sorted(database.as_client().read("mine")) == [(0, 3), (0, 4)]
        and database.read("theirs").count() == 5
    )
    assert collect_sorted(
        spark.newSession().sql("SHOW TABLES IN registered"), "tableName"
    ) == [("mine",), ("theirs",)]
    assert spark.read.parquet(f"{tmp_path}/mine-3").count() == 3
