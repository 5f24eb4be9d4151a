"""The document schema shared by all operators, and helpers for joining results back to the input rows.

A document has an integer `doc_id` and a `text`. Null text is treated as empty. Ids may be null or duplicated: each row
is evaluated on its own text. Other columns never collide with an operator's internal columns, regardless of name.
"""

from __future__ import annotations

import pickle
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.session import setting
from haulhouse.sources.scratch import materialize, materialize_with_metrics

# Non-null composite join key, equal only for rows with the same id and text.
KEY_COLUMNS = ["id_key", "row_hash"]
KEY_SCHEMA = "id_key long, row_hash long"

# Sending a batch to Python creates several copies of it, all outside the executor heap.
ARROW_BATCH_BYTES = 11 << 20
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum in-memory size of a broadcast lookup table, and an upper bound on the size of a row excluding arrays.
MAX_BROADCAST_BYTES = 128 << 20
_LOOKUP_ROW_BYTES = 64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set an Arrow batch size suitable for text, unless the session already has one configured.

    The setting is not restored afterwards, because results are evaluated lazily.
    """
    spark.conf.set(
        _ARROW_BATCH_CONFIG_KEY,
        spark.conf.get(_ARROW_BATCH_CONFIG_KEY, str(ARROW_BATCH_BYTES)),
    )


def with_row_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text`, `KEY_COLUMNS` and any `extra_columns`. The first step of every operator."""
    limit_arrow_batches(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key_columns = F.coalesce(doc_id, F.lit(0)).alias("id_key"), F.xxhash64(
        doc_id, text
    ).alias("row_hash")
    return docs.select(
        doc_id.alias("doc_id"), text.alias("text"), *key_columns, *extra_columns
    )


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions in `with_row_key`. Unpack with `select("row.*")`."""
    return F.struct("*").alias("row")


def anti_join_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` with no match in `excluded` on `KEY_COLUMNS`."""
    keys = materialize_lookup(excluded.select(*KEY_COLUMNS), "dropped")
    return (
        with_row_key(docs, row_struct())
        .join(keys, KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete a query's shuffle files when it ends, instead of waiting for garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and delete the shuffle files used to compute them."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose)


def materialize_lookup(
    rows: DataFrame, purpose: str, array_bytes: Column | int = 0
) -> DataFrame:
    """Materialize a lookup table to join back to the documents. `array_bytes` bounds the size of each row's arrays.

    If its measured size allows, the table is broadcast to avoid shuffling the text. Otherwise both sides are shuffled.
    """
    with shuffle_cleanup(rows.sparkSession):
        lookup, metrics = materialize_with_metrics(
            rows, purpose, bytes=F.sum(F.lit(_LOOKUP_ROW_BYTES) + array_bytes)
        )
    return (
        F.broadcast(lookup)
        if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES
        else lookup
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object and its code using cloudpickle. Each worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
