"""Detect hot keys and mitigate data skew in joins and group aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys with fewer rows are not worth splitting, regardless of their share of the data.
MIN_HOT_ROWS = 50_000

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hash_bucket(columns: Sequence[Column | str], min_buckets: int) -> Column:
    # Unlike modulo, a bitmask is non-nullable, so Spark does not add a null filter for it to the scan.
    return F.xxhash64(*columns).bitwiseAND(2 ** (min_buckets - 1).bit_length() - 1)


def detect_hot_keys(rows: DataFrame, key: Column | str) -> Column | None:
    """Return a predicate matching keys with more rows than an average shuffle partition, or None if no key is hot.

    Rows are counted by hash bucket, so each task emits a bounded number of counts regardless of key cardinality.
    The few regular keys that share a bucket with a hot key are also treated as hot.
    """
    num_partitions = _shuffle_partitions(rows)
    bucket = _hash_bucket([key], 8 * num_partitions)
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    threshold = max(MIN_HOT_ROWS, sum(bucket_counts.values()) / num_partitions)
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def splittable(rows: DataFrame) -> DataFrame:
    """Allow skew join optimisation on rows that were just grouped or joined by the join key.

    Spark splits a skewed key only when both sides are shuffled for the join, and it would not reshuffle these rows.
    Coalescing to more partitions than exist moves no data, but discards the known output partitioning.
    """
    return rows.coalesce(2**24)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add group-level aggregates to every row, like a window partitioned by non-null `keys`.

    Each group is salted by the `spread` columns, which should distinguish its rows. The final aggregation sees
    only one partial result per salt, and is joined back on key and salt. Pass an empty `spread` to skip salting
    when all groups are known to be small.
    """
    window = Window.partitionBy(*keys)
    if not spread:
        return rows.withColumns(
            {
                name: agg_func(value).over(window)
                for name, (agg_func, value) in aggregates.items()
            }
        )
    salted_df = rows.withColumn(
        "_salt", _hash_bucket(spread, 4 * _shuffle_partitions(rows))
    )
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    totals_df = partial_df.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(totals_df, [*keys, "_salt"]).drop("_salt")
