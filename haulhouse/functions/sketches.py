"""Compact data summaries: HyperLogLog sketches that can be stored and merged, and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate a group's non-null integers into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, HLL_PRECISION)


def distinct_estimate(sketch: Column | str) -> Column:
    """Merge a group's sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of up to 63 columns.

    Spark's hash skips nulls, so (a, null) would collide with (null, a). A null bitmask is included to prevent this.
    """
    null_mask = " | ".join(
        f"IF({column} IS NULL, {1 << i}L, 0L)" for i, column in enumerate(columns)
    )
    return F.xxhash64(F.expr(null_mask), *columns)
