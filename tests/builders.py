"""Builders for small test input tables. All people, addresses and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from haulhouse.sources import master as m
from haulhouse.sources.fleet import MATERIALS, OPERATIONAL_TABLES, table_path
from haulhouse.sources.schema import Field, Table

INPUT_TABLES = (
    m.MASTER,
    replace(m.MASTER, name="fleet_followup"),
    *OPERATIONAL_TABLES,
    MATERIALS,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,0)": pa.decimal128(18, 0),
}
DEFAULT_VALUES = {"string": "x", "timestamp_ntz": "1990-01-01"}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build a table from partial rows. Missing keys count up from 1, required fields get defaults, others are null."""
    records = []
    for row_number, row in enumerate(rows, 1):
        assert set(row) <= set(table.columns), set(row) - set(table.columns)
        defaults = {
            field.name: DEFAULT_VALUES.get(field.type, 1)
            for field in table.fields
            if field.required
        }
        values = {**defaults, **dict.fromkeys(table.key, row_number), **row}
        records.append(
            {
                field.name: _coerce_value(values.get(field.name), field)
                for field in table.fields
            }
        )
    return pa.Table.from_pylist(
        records,
        pa.schema((field.name, ARROW_TYPES[field.type]) for field in table.fields),
    )


def _coerce_value(value, field: Field):
    if isinstance(value, str) and field.type == "timestamp_ntz":
        return datetime.fromisoformat(value)
    return (
        Decimal(str(value))
        if value is not None and field.type.startswith("decimal")
        else value
    )


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> Path:
    """Write all input tables as Parquet. Tables omitted from `rows` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.pop(table.name, [])),
            table_path(data_dir, table),
        )
    assert not rows, rows
    return data_dir


def append_table_file(
    data_dir: Path, table: Table, file_name: str, rows: Iterable[Mapping]
) -> Path:
    """Add a Parquet file to a table stored as a directory."""
    path = Path(table_path(data_dir, table), file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return path


def columns(group: m.FieldGroup, *values) -> dict:
    """Map the column names of an export field group to `values`, in order."""
    return dict(zip((field.name for field in group.values()), values, strict=True))


def make_truck(
    plate: str | None = "A", model: str = "M1", brand: str | None = "B1"
) -> dict:
    truck_columns = columns(
        m.TRUCK, plate, f"chassis {plate}", f"engine {plate}", "2010-01-01"
    )
    return (
        truck_columns
        | columns(m.MODEL, model, 300, 9000, 100)
        | columns(m.BRAND, brand)
    )


def make_person(
    role: m.FieldGroup, number: int | None, birth_year: int = 1995, rate: float = 100
) -> dict:
    if number is None:
        return {}
    contact = f"Street {number}", 5550000 + number, f"p{number}@example.com"
    return columns(
        role,
        number,
        f"First {number}",
        f"Last {number}",
        1000 + number,
        *contact,
        f"{birth_year}-06-15",
        rate,
    )


def make_trip_row(
    start="2020-01-10 08:30",
    end="2020-01-10 18:10",
    fuel=5,
    package=("S", 10),
    quantity=1,
    plate="A",
    driver=(1,),
) -> dict:
    """Build an export row for one package line. `driver` holds the arguments for `make_person`."""
    row = (
        make_truck(plate)
        | make_person(m.DRIVER, *driver)
        | columns(m.TRIP, start, end, fuel)
    )
    row |= columns(m.ROUTE, "North", "South", 1000, 200)
    if package:
        row |= columns(m.PACKAGE_TYPE, package[0], 20, 1, 1, 1, package[1]) | columns(
            m.PACKAGE_LINE, quantity
        )
    return row


def make_repair_row(
    ordered_at="2020-03-10",
    task=(1, "T1", 3),
    start="2020-03-10",
    end="2020-03-11",
    material=("MA", "Filter", 20),
    plate="A",
    workshop="W1",
    mechanic=(9, 1980, 10),
) -> dict:
    """Build an export row for one material of a repair task. `task` is a (code, name, estimate) tuple."""
    row = (
        make_truck(plate)
        | make_person(m.MECHANIC, *mechanic)
        | columns(m.ORDER, ordered_at, "CLOSED")
    )
    row |= columns(
        m.WORKSHOP,
        workshop,
        f"Yard {workshop}",
        "North",
        f"{workshop}@example.com",
        5551000,
    )
    row |= columns(m.TASK, task[0], task[1], "PLANNED", task[2]) | columns(
        m.EXECUTION, start, start, end
    )
    return row | (columns(m.MATERIAL, *material) if material else {})
