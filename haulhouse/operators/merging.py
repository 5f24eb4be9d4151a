"""Merge batches into a stored, partitioned table, touching only the affected partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.sources.layer import Layer, TablePart
from haulhouse.sources.schema import Table

Combine = Callable[[DataFrame], DataFrame]


class StagedChange(NamedTuple):
    """Staged parts and the published parts they replace, for the caller to publish along with its progress state."""

    add: list[TablePart]
    drop: list[TablePart]


def make_aggregator(table: Table, **agg_funcs: str) -> Combine:
    """Build a function that aggregates by key, using each column's SQL aggregate in `agg_funcs` (default: sum)."""
    measures = [
        f"{agg_funcs.get(name, 'sum')}({name}) AS {name}"
        for name in table.columns[table.key_width :]
    ]
    return lambda df: df.groupBy(table.key).agg(*map(F.expr, measures))


@dataclass(frozen=True)
class MergedTable:
    """A partitioned table that is updated incrementally in batches.

    partition: low-cardinality integer expression derived from the key, such as a period id.
    combine: reduces rows to one per key; must accept its own output as input.
    max_pieces: maximum number of parts per partition before the smallest are compacted. Values above 1 avoid
        rewriting a large partition for a small batch, at the cost of merging the parts on `read`.
    gather: see `Layer.stage_by`; useful when a batch spans many partitions.
    """

    layer: Layer
    table: Table
    partition: Column
    combine: Combine
    max_pieces: int = 1
    gather: bool = False

    def read(self) -> DataFrame:
        """Return the published table with one row per key."""
        df = self.layer.read(self.table)
        return self._combined(df) if self._partitions_with(pieces=2) else df

    def upsert(self, df: DataFrame) -> StagedChange:
        """Update rows with matching keys, insert new keys and leave other rows unchanged."""
        return self._add(self._stage(self._combined(df)))

    def append_unseen(self, df: DataFrame) -> StagedChange:
        """Insert new keys and skip existing ones, so that no key appears in more than one part."""
        staged_parts = self._stage(self._combined(df))
        overlapping_parts = _filter_by_partition(
            staged_parts, self._partitions_with(pieces=1)
        )
        if overlapping_parts:
            existing_df = self._read(
                _filter_by_partition(
                    self.layer.parts(self.table),
                    {part.name for part in overlapping_parts},
                )
            )
            staged_parts = self._restage(
                staged_parts,
                overlapping_parts,
                self._read(overlapping_parts).join(
                    existing_df, self.table.key, "left_anti"
                ),
            )
        return self._add(staged_parts)

    def _add(self, staged_parts: list[TablePart]) -> StagedChange:
        """Add staged parts to their partitions, compacting any partition that would exceed `max_pieces`."""
        overflow_parts = _filter_by_partition(
            staged_parts, self._partitions_with(self.max_pieces)
        )
        replaced_parts = [
            existing_part
            for part in overflow_parts
            for existing_part in self._to_compact_with(part)
        ]
        if overflow_parts:
            staged_parts = self._restage(
                staged_parts,
                overflow_parts,
                self._combined(self._read(overflow_parts + replaced_parts)),
            )
        return StagedChange(staged_parts, replaced_parts)

    def _to_compact_with(self, staged_part: TablePart) -> list[TablePart]:
        """Select the parts of a full partition to compact with `staged_part`, smallest first.

        Takes enough parts to stay within `max_pieces`, plus any no larger than the cumulative size so far. A large part
        is therefore rewritten only once an equal amount of new data has accumulated.
        """
        existing_parts = _filter_by_partition(
            self.layer.parts(self.table), {staged_part.name}
        )
        selected_parts = []
        total_size = self.layer.folder.size(staged_part.directory)
        for size, part in sorted(
            (self.layer.folder.size(part.directory), part) for part in existing_parts
        ):
            if (
                len(existing_parts) - len(selected_parts) < self.max_pieces
                and size > total_size
            ):
                break
            selected_parts.append(part)
            total_size += size
        return selected_parts

    def _restage(
        self, staged_parts: list[TablePart], stale_parts: list[TablePart], df: DataFrame
    ) -> list[TablePart]:
        """Stage `df` in place of `stale_parts` and return the updated list of staged parts."""
        new_parts = self._stage(df)
        self.layer.discard(stale_parts)
        return [part for part in staged_parts if part not in stale_parts] + new_parts

    def _partitions_with(self, pieces: int) -> set[str]:
        counts = Counter(part.name for part in self.layer.parts(self.table))
        return {name for name, count in counts.items() if count >= pieces}

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.table.conform(self.combine(df))

    def _stage(self, df: DataFrame) -> list[TablePart]:
        return self.layer.stage_by(self.table, df, self.partition, self.gather)

    def _read(self, parts: list[TablePart]) -> DataFrame:
        return self.layer.read(self.table, parts)


def _filter_by_partition(
    parts: Iterable[TablePart], partitions: Collection[str]
) -> list[TablePart]:
    return [part for part in parts if part.name in partitions]
