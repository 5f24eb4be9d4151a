"""Table definitions: column types and the constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TIME = "timestamp_ntz"
LONG_NUMBER = "decimal(18,0)"
TEXT_LENGTH = 255
CODE_LENGTH = 100


@dataclass(frozen=True)
class Field:
    """A column definition. If `parent` is set, it is a foreign key: non-null values must be keys of that table."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first `key_width` fields form the primary key."""

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def id_column(self) -> str:
        """The column referenced by foreign keys in other tables."""
        return self.fields[0].name

    @property
    def links(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )


def table(
    name: str, *fields: Field, key_width: int = 1, format: str = "parquet"
) -> Table:
    return Table(name, fields, key_width, format)


def text(name: str, max_length: int = TEXT_LENGTH, required: bool = True) -> Field:
    """Define a string column with a maximum length."""
    return Field(name, "string", required, max_length)


def optional(name: str, dtype: str) -> Field:
    return Field(name, dtype, required=False)


def foreign_key(name: str, parent: Table, required: bool = False) -> Field:
    """Define a foreign key column that references `parent`."""
    return Field(name, parent.fields[0].type, required, parent=parent)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Arrow makes it a local relation, so the planner knows its exact size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
