"""Row-level expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def stack_rows(rows: Sequence[Sequence[str]], *column_names: str) -> Column:
    """Unpivot SQL expressions, such as aggregates from a single scan, into rows with the given column names."""
    stack_args = ", ".join(expr for row in rows for expr in row)
    return F.expr(f"stack({len(rows)}, {stack_args}) AS ({', '.join(column_names)})")
