"""Skew-aware running aggregates over each key's ordered rows.

Regular keys use a plain window, which sorts each key in a single task. Hot keys are range-partitioned into
slices instead: each slice computes its own window and combines it with the aggregate carried over from the
preceding slices. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.operators.skew import detect_hot_keys
from haulhouse.sources.scratch import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over all preceding or all following rows, excluding the current row."""

    value: Column | str
    fold: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column | str, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Reverse the sort to look ahead: an unbounded following frame would be recomputed for every row.
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def sum_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Build a maximum over preceding rows. For a struct starting with the order columns, this is the previous row."""
    return RunningAggregate(value, F.max, F.greatest)


def sum_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, sum_before(value).combine, looks_ahead=True)


def min_after(value: Column | str) -> RunningAggregate:
    """Build a minimum over following rows. For a struct starting with the order columns, this is the next row."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame, key: str, order: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per non-null `key`. An aggregate is null when its frame has no non-null values.

    `rows` is scanned several times, so materialise it first if it is expensive.
    """
    is_hot = detect_hot_keys(rows, key)
    if is_hot is None:
        return _aggregate_within_groups(rows, [key], order, aggregates)
    regular_df = _aggregate_within_groups(
        rows.filter(~is_hot), [key], order, aggregates
    )
    return regular_df.unionByName(
        _aggregate_across_slices(rows.filter(is_hot), key, order, aggregates)
    )


def _aggregate_within_groups(
    rows: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.over(agg.value, partition_by, order)
            for name, agg in aggregates.items()
        }
    )


def _aggregate_across_slices(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range partition bounds are non-deterministic, so materialise the slices to keep them stable.
    sliced_df = materialize(
        rows.repartitionByRange(key, *order).withColumn(SLICE, F.spark_partition_id()),
        "slices",
    )
    slice_totals_df = sliced_df.groupBy(key, SLICE).agg(
        *(agg.fold(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_exprs = {
        f"_carried_{name}": agg.over(name, [key], [SLICE])
        for name, agg in aggregates.items()
    }
    # Only keys that cross a slice boundary carry a value over, so the broadcast has at most two rows per partition.
    carry_df = F.broadcast(
        slice_totals_df.withColumns(carry_exprs)
        .drop(*aggregates)
        .dropna(how="all", subset=list(carry_exprs))
    )
    combined_exprs = [
        agg.combine(F.col(f"_carried_{name}"), F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    partial_df = _aggregate_within_groups(sliced_df, [key, SLICE], order, aggregates)
    return partial_df.join(carry_df, [key, SLICE], "left").select(
        *rows.columns, *combined_exprs
    )
