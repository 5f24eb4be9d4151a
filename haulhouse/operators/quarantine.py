"""Write a table's valid rows and quarantine its rejected rows in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from haulhouse.operators.constraints import REASON
from haulhouse.sources.layer import Layer, TablePart
from haulhouse.sources.schema import Field, Table, table

# Concurrent writers (one each for accepted and rejected rows, or one per five-year period) let Spark skip sorting by
# output partition. Spark falls back to sorting when this limit is reached, not exceeded. The setting is never lowered
# again, because that would fail any write that another thread has already planned without a sort.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16

# `record` holds the rejected values as JSON, since they may not match any table's schema.
QUARANTINE = table(
    "quarantine",
    Field("load_name", "string"),
    Field(REASON, "string"),
    Field("record", "string"),
    key_width=0,
)


@dataclass(frozen=True)
class StagedSplit:
    """Staged output, split into accepted and rejected parts."""

    accepted: list[TablePart]
    rejected: list[TablePart]
    row_count: int
    rejected_count: int
    first_reason: str | None

    @property
    def parts(self) -> list[TablePart]:
        return self.accepted + self.rejected


def _quarantine_columns(flagged_df: DataFrame, load_name: str) -> list[str]:
    """Return SQL expressions for the `QUARANTINE` columns, which are null for accepted rows."""
    columns_sql = ", ".join(name for name in flagged_df.columns if name != REASON)
    return [
        f"IF({REASON} IS NULL, NULL, '{load_name}') AS load_name",
        REASON,
        f"IF({REASON} IS NULL, NULL, to_json(struct({columns_sql}), map('ignoreNullFields', 'false'))) AS record",
    ]


def stage_with_quarantine(
    layer: Layer,
    load_name: str,
    target: Table,
    flagged_df: DataFrame,
    strict: bool = False,
    partition_by: Sequence[str] = (),
) -> StagedSplit:
    """Stage rows without a rejection `reason` for `target`, and quarantine the rest.

    In `strict` mode the caller publishes nothing if any row is rejected, so rows are counted but not split.
    They can then be partitioned by `partition_by` instead.
    """
    cast_exprs = [
        f"try_cast({field.name} AS {field.type}) AS {field.name}"
        for field in target.fields
    ]
    observation = Observation()
    df = flagged_df.observe(
        observation,
        F.expr(f"count_if({REASON} IS NULL) AS row_count"),
        F.expr(f"count({REASON}) AS rejected_count"),
        F.expr(f"min({REASON}) AS first_reason"),
    )
    if int(layer.spark.conf.get(_OPEN_FILES_SETTING)) < _OPEN_FILES:
        layer.spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    if strict:
        return StagedSplit(
            [layer.stage(target, df.selectExpr(*cast_exprs), load_name, partition_by)],
            [],
            **observation.get,
        )
    df = df.selectExpr(*cast_exprs, *_quarantine_columns(flagged_df, load_name))
    parts = layer.stage_by(target, df, F.col(REASON).isNull())
    return StagedSplit(
        accepted=[
            TablePart(target.name, load_name, part.directory)
            for part in parts
            if part.name == "true"
        ],
        rejected=[
            TablePart(QUARANTINE.name, load_name, part.directory)
            for part in parts
            if part.name == "false"
        ],
        **observation.get,
    )


def rejected_rows(flagged_df: DataFrame, load_name: str) -> DataFrame:
    """Return the rows with a rejection `reason`, in the `QUARANTINE` schema."""
    return flagged_df.filter(F.col(REASON).isNotNull()).selectExpr(
        *_quarantine_columns(flagged_df, load_name)
    )


def stage_rejected(
    layer: Layer, load_name: str, flagged_df: DataFrame
) -> list[TablePart]:
    """Stage only the rejected rows, for jobs that process the accepted rows further."""
    rejected_df = rejected_rows(flagged_df, load_name)
    return [
        part._replace(name=load_name)
        for part in layer.stage_by(QUARANTINE, rejected_df, F.lit(False))
    ]
