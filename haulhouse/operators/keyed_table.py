"""Copy-on-write changes to a keyed table, rewriting only the buckets that contain changed keys.

Each key maps to a 64-bit *address*, and the table is range-partitioned by address into buckets. Each bucket is a table
part named after its lower bound. A fixed fraction of keys is sampled by hash, and a bucket is split at its samples
once it has twice the target number of them. The table therefore never needs a full count or repartition as it grows.

Data files always hold fully merged rows. There is no merge on read, and a change becomes visible atomically when the
caller publishes it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.merging import StagedChange, Combine
from haulhouse.operators.versions import (
    ACTION,
    deletions,
    update_from,
    upsert,
    with_composite_key,
)
from haulhouse.sources.layer import Layer, TablePart
from haulhouse.sources.schema import Field, Table
from haulhouse.sources.scratch import materialize, release

ROWS_PER_BUCKET = 4_000_000
# Tables with fewer buckets are also split at quantiles of the incoming addresses.
MIN_BUCKETS = 16

_MIN_ADDRESS = -(2**63)
_SAMPLES_PER_BUCKET = 16
_NAME_PREFIX = "from "


class KeyedTable:
    """A stored table modified by `key`, which defaults to its primary key. Key matching is null-safe.

    `address` is a non-null bigint expression derived from the key, by default a hash. If batches contain recent keys,
    use an expression that increases over time, so that each batch touches only the last few buckets. A bucket is
    split into buckets of about `rows_per_bucket` keys when it reaches twice that size.
    """

    def __init__(
        self,
        layer: Layer,
        table: Table,
        key: Sequence[str] | None = None,
        address: Column | None = None,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        self.layer = layer
        self.table = table
        self.key = list(key or table.key)
        self._address = F.xxhash64(*self.key) if address is None else address
        sample_interval = max(1, rows_per_bucket // _SAMPLES_PER_BUCKET)
        self._samples = F.collect_set(
            F.when(F.xxhash64(self._address) % sample_interval == 0, self._address)
        )
        self._changes = replace(
            table,
            name=f"{table.name}_changes",
            fields=(*table.fields, Field(ACTION, "string")),
        )

    def read(self) -> DataFrame:
        return self.layer.read(self.table)

    def read_changes(self) -> DataFrame:
        """Return the rows 'inserted', 'updated' or 'deleted' by the last merge. Deleted rows keep their old values."""
        return self.layer.read(self._changes)

    def read_with_actions(self) -> DataFrame:
        """Return all rows with their action from the last merge: 'inserted', 'updated' or 'unchanged'."""
        actions_df = with_composite_key(self.read_changes(), self.table.key).select(
            "_key", ACTION
        )
        joined_df = with_composite_key(self.read(), self.table.key).join(
            actions_df, "_key", "left"
        )
        return joined_df.drop("_key").fillna({ACTION: "unchanged"})

    def load(self, df: DataFrame) -> StagedChange:
        """Stage a full overwrite of the table. `df` is scanned twice, so materialise it first if it is expensive."""
        df = self.table.conform(df)
        _, bounds = self._survey(df, [])
        return StagedChange(
            self._stage(df, bounds), self.layer.parts(self.table, self._changes)
        )

    def update_from(self, incoming_df: DataFrame) -> StagedChange:
        """Update matching rows with the columns present in `incoming_df`, ignoring unmatched keys.

        Incoming rows are deduplicated by key, keeping the row with the greatest values. Buckets with no changed values
        are read but not rewritten.
        """
        return self._apply(
            incoming_df,
            lambda target_df, source_df: update_from(target_df, source_df, self.key),
        )

    def upsert(
        self,
        incoming_df: DataFrame,
        fill_missing: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StagedChange:
        """Apply `update_from` and insert new keys. `fill_missing` populates inserted rows, e.g. with generated ids."""
        return self._apply(
            incoming_df,
            lambda target_df, source_df: fill_missing(
                upsert(target_df, source_df, self.key)
            ),
        )

    def delete(self, keys_df: DataFrame) -> StagedChange:
        """Delete all rows with the given keys, ignoring unmatched keys. Buckets left empty are dropped."""
        return self._apply(
            keys_df.select(self.key), partial(deletions, key=self.key, matched=True)
        )

    def sync(self, snapshot_df: DataFrame) -> StagedChange:
        """Upsert `snapshot_df` and delete keys missing from it. Reads every bucket but rewrites only changed ones."""

        def compute_diff(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return upsert(target_df, source_df, self.key).unionByName(
                deletions(self.read(), source_df, self.key, matched=False)
            )

        return self._apply(snapshot_df, compute_diff)

    def accumulate(self, df: DataFrame, combine: Combine) -> StagedChange:
        """Aggregate `df` into the stored rows. `combine` must return one row per key and accept its own output."""
        incoming_df = materialize(self.table.conform(combine(df)), "arrived")
        affected_buckets, bounds = self._survey(
            incoming_df, self.layer.parts(self.table)
        )
        totals_df = (
            combine(self.layer.read(self.table, affected_buckets).union(incoming_df))
            if affected_buckets
            else incoming_df
        )
        change = StagedChange(
            self._stage(self.table.conform(totals_df), bounds), affected_buckets
        )
        release(incoming_df)
        return change

    def _apply(
        self, incoming_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> StagedChange:
        """Stage a merge, writing the change log first to persist generated ids and identify the buckets to rewrite."""
        if set(self.table.key).difference(self.key).intersection(incoming_df.columns):
            raise ValueError(f"The primary key of {self.table.name} cannot be updated.")
        incoming_schema = replace(
            self.table,
            fields=tuple(f for f in self.table.fields if f.name in incoming_df.columns),
        )
        deduplicated_df = (
            incoming_schema.conform(incoming_df)
            .groupBy(self.key)
            .agg(F.max(F.struct(*incoming_schema.columns)).alias("greatest"))
        )
        source_df = materialize(deduplicated_df.select("greatest.*"), "arrived")
        buckets = self.layer.parts(self.table)
        candidate_buckets = _get_buckets_starting_at(
            source_df.agg(
                F.collect_set(self._bucket(_get_bucket_bounds(buckets)))
            ).first()[0],
            buckets,
        )
        merged_df = merge(
            self.layer.read(self.table, candidate_buckets), source_df
        ).filter(F.col(ACTION) != "unchanged")
        change_log = self.layer.stage(self._changes, self._changes.conform(merged_df))
        release(source_df)

        changes_df = self.layer.read(self._changes, [change_log])
        affected_buckets, bounds = self._survey(
            changes_df, self.layer.parts(self.table)
        )
        existing_df, keyed_changes_df = (
            with_composite_key(df, self.table.key)
            for df in (self.layer.read(self.table, affected_buckets), changes_df)
        )
        upserts_df = changes_df.filter(F.col(ACTION) != "deleted").drop(ACTION)
        rewritten_df = (
            existing_df.join(keyed_changes_df, "_key", "left_anti")
            .drop("_key")
            .unionByName(upserts_df)
        )
        return StagedChange(
            [change_log, *self._stage(rewritten_df, bounds)],
            [*self.layer.parts(self._changes), *affected_buckets],
        )

    def _survey(
        self, df: DataFrame, buckets: list[TablePart]
    ) -> tuple[list[TablePart], list[int]]:
        """Return the `buckets` affected by `df` and the bucket lower bounds to use when writing it."""
        bounds = _get_bucket_bounds(buckets)
        fractions = [i / MIN_BUCKETS for i in range(1, MIN_BUCKETS)]
        quantiles_expr = (
            F.percentile_approx(self._address, fractions)
            if len(buckets) < MIN_BUCKETS
            else F.lit(None)
        )
        affected_bounds, samples, quantiles = df.agg(
            F.collect_set(self._bucket(bounds)), self._samples, quantiles_expr
        ).first()

        def get_lower_bound(address: int) -> int:
            return bounds[bisect_right(bounds, address) - 1]

        # Only buckets that receive a sample can have crossed the split threshold.
        if sampled_buckets := _get_buckets_starting_at(
            map(get_lower_bound, samples), buckets
        ):
            samples += (
                self.layer.read(self.table, sampled_buckets)
                .agg(self._samples)
                .first()[0]
            )
        split_points = list(quantiles or ())
        stride = _SAMPLES_PER_BUCKET
        for _, bucket_samples in groupby(sorted(set(samples)), get_lower_bound):
            split_points += list(bucket_samples)[stride : 1 - stride : stride]
        return _get_buckets_starting_at(affected_bounds, buckets), sorted(
            {*bounds, *split_points}
        )

    def _bucket(self, bounds: list[int]) -> Column:
        """Binary-search the ascending `bounds` for the greatest one at or below each row's address."""
        # A single string parses much faster than an array of literals, and Spark converts it to an array only once.
        bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast(
            "array<bigint>"
        )
        steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

        def binary_search(address: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    F.get(bounds_array, index + step) <= address, index + step
                ).otherwise(index)

            return F.get(bounds_array, F.aggregate(steps, F.lit(0), advance))

        return F.transform(F.array(self._address), binary_search)[0]

    def _stage(self, df: DataFrame, bounds: list[int]) -> list[TablePart]:
        parts = self.layer.stage_by(self.table, df, self._bucket(bounds), gather=True)
        return [part._replace(name=_NAME_PREFIX + part.name) for part in parts]


def _get_bucket_bounds(buckets: list[TablePart]) -> list[int]:
    if not all(bucket.name.startswith(_NAME_PREFIX) for bucket in buckets):
        raise ValueError(
            f"{buckets[0].table} is not stored in buckets, so it has to be loaded first."
        )
    return sorted(
        {
            _MIN_ADDRESS,
            *(int(bucket.name.removeprefix(_NAME_PREFIX)) for bucket in buckets),
        }
    )


def _get_buckets_starting_at(
    addresses: Iterable[int], buckets: list[TablePart]
) -> list[TablePart]:
    names = {f"{_NAME_PREFIX}{address}" for address in addresses}
    return [bucket for bucket in buckets if bucket.name in names]
