"""Row-by-row processing of sorted partitions, for transformations that carry state across rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 4 << 20
# Estimated size of a row, excluding its potentially large payload.
_ROW_BYTES = 512


def map_rows(
    df: DataFrame,
    partition_func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    size: Callable[[dict], int] = lambda row: 0,
) -> DataFrame:
    """Apply `partition_func` to each partition's rows in order, keeping only one input and one output batch in memory.

    `size` returns the size in bytes of an output row's large payload, if it has one.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in partition_func(
            row for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(row)
            buffered_bytes += _ROW_BYTES + size(row)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)
