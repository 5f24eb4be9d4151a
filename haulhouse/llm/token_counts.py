"""Count tokens without shuffling texts or ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.llm.batches import slice_by_size, byte_lengths
from haulhouse.llm.corpus import with_row_key, share
from haulhouse.llm.tokenizer import TEXT_BYTES, Encoder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = TEXT_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 size) and `n_tokens` (excluding added special tokens) for each row.

    Texts are tokenized in batches of `batch_bytes`, split at safe boundaries, and only the counts return to Spark.
    A null or empty text has zero bytes and tokens. Rows with a null or duplicate id are counted like any other,
    extra columns are ignored, and an empty input gives an empty result.
    """
    n_bytes = F.octet_length("text").cast("long")
    n_tokens = token_count(docs.sparkSession, tokenizer_path, batch_bytes)
    return with_row_key(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )


def token_count(
    spark: SparkSession, tokenizer_path: str, batch_bytes: int = TEXT_BYTES
) -> Column:
    """Return a column with the token count of `text`, which must not be null."""
    encoder = share(spark, Encoder(tokenizer_path))

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for rows in slice_by_size(byte_lengths(texts), batch_bytes):
            counts[rows] = encoder.value.count(texts[rows])
        return pa.array(counts)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on the count.
    return n_tokens.asNondeterministic()("text")
