"""Helpers for comparing Spark and DuckDB results on the same input tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from haulhouse.sources.fleet import table_path
from tests.builders import INPUT_TABLES


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(table_path(data_dir, table))
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to 12 significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        [float(f"{v:.12g}") if isinstance(v, float) else v for v in c.to_pylist()]
        for c in table.columns
    ]
    return Counter(zip(*columns))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, for comparison with hand-computed values."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
