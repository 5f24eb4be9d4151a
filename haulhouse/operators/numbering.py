"""Generate surrogate keys without a counter or a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.sources.schema import create_local_df
from haulhouse.sources.scratch import materialize


def with_unique_ids(df: DataFrame, id_col: str, above: int = 0) -> DataFrame:
    """Add unique ids greater than `above` without a shuffle. Ids follow the current row order and may have gaps.

    They are non-deterministic, so materialise the result before referencing them.
    """
    return df.withColumn(id_col, F.monotonically_increasing_id() + (above + 1))


def highest_id(df: DataFrame, id_col: str) -> int:
    return df.agg(F.max(id_col)).first()[0] or 0


def with_row_numbers(df: DataFrame, output_col: str, order: Sequence[str]) -> DataFrame:
    """Add deterministic, consecutive row numbers starting at 1, in ascending `order` with nulls first.

    Range partitions are sorted in parallel and materialised. Their row counts then determine the offsets
    that convert partition-local ids to global row numbers.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_local": F.monotonically_increasing_id(),
            }
        ),
        "ranges",
    )
    offsets, next_number = [], 1
    for partition_id, min_id, row_count in sorted(
        indexed_df.groupBy("_range").agg(F.min("_local"), F.count("*")).collect()
    ):
        offsets.append((partition_id, next_number - min_id))
        next_number += row_count
    joined_df = indexed_df.join(
        F.broadcast(
            create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return joined_df.select(
        (F.col("_local") + F.col("_shift")).alias(output_col), *df.columns
    )
