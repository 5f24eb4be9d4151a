"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of varying size and cost, following Crainic et al., "Efficient lower bounds and
heuristics for the variable cost and size bin packing problem" (2011). Each piece goes into the best-fitting open bin of
any size. If none fits, a new bin is opened with the lowest cost per token among the sizes that can hold the piece.
Finally, each bin is resized to the cheapest capacity that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.corpus import with_row_key, stored
from haulhouse.llm.token_counts import token_count

# Cost of each sequence length, in tokens: a fixed overhead, a linear term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}


def pack_documents(
    docs: DataFrame, tokenizer_path: str, costs: Mapping[int, float] = SEQUENCE_COSTS
) -> DataFrame:
    """Count each document's tokens and pack them with `pack_sequences`.

    Each text gets an end-of-text token, so a null or empty text occupies one position. Each piece also carries the
    `row_hash` from `corpus.with_row_key`, which identifies its text when ids are null or duplicated.
    """
    n_tokens = token_count(docs.sparkSession, tokenizer_path) + 1
    return pack_sequences(
        with_row_key(docs).withColumn("n_tokens", n_tokens),
        costs,
        ids=("doc_id", "row_hash"),
    )


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_group: int = 8192,
    ids: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Pack all tokens of rows with integer `ids` and `n_tokens` into bins whose capacities are keys of `costs`.

    Returns one row per piece: its `ids`, `token_start` within the document, `n_tokens`, `bin_id`, the bin's `capacity`
    and the piece's `bin_offset`. Only documents longer than the largest capacity are split, into pieces of that length
    plus a remainder. Pieces are hash-partitioned into groups of about `pieces_per_group`, each a representative sample
    of the lengths, and the groups are packed in parallel. The result is independent of row order and partitioning.

    Rows without a positive length are skipped. Rows with null or duplicate ids are each packed, and ties on length are
    broken by id. Extra columns are ignored, and empty input returns an empty result.
    """
    if not costs or min(costs) < 1:
        raise ValueError("At least one capacity is needed, and all must be positive.")
    costs, max_capacity = dict(costs), max(costs)
    doc_lengths = lengths.select(
        *(F.col(name).cast("long") for name in ids),
        F.col("n_tokens").cast("long").alias("length"),
    )
    # Number the copies of duplicate rows so they can hash to different groups.
    row_counts = stored(
        doc_lengths.filter("length > 0")
        .groupBy(*ids, "length")
        .agg(F.count("*").alias("copies")),
        "lengths",
    )
    n_pieces = (
        row_counts.agg(
            F.sum(F.col("copies") * F.ceil(F.col("length") / max_capacity))
        ).first()[0]
        or 1
    )
    group_id = F.pmod(
        F.xxhash64(*ids, "length", "copy", "token_start"),
        F.lit(math.ceil(n_pieces / pieces_per_group)),
    )
    piece_columns = [*ids, "token_start", "n_tokens"]
    pieces = (
        _explode_copies(row_counts, pieces_per_group)
        .withColumn(
            "token_start",
            F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(max_capacity))),
        )
        .withColumn(
            "n_tokens",
            F.least(F.col("length") - F.col("token_start"), F.lit(max_capacity)),
        )
        .select(group_id.alias("group"), *piece_columns)
    )

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in piece_columns[:-1]),
            ]
        )
        bins, offsets, capacities = map(
            np.array, best_fit(rows["n_tokens"].to_pylist(), costs)
        )
        assignments = {
            "bin_id": rows["group"][0].as_py() << 32 | bins,
            "capacity": capacities[bins],
            "bin_offset": offsets,
        }
        return pa.table({name: rows[name] for name in piece_columns} | assignments)

    schema = ", ".join(
        f"{name} long" for name in (*piece_columns, "bin_id", "capacity", "bin_offset")
    )
    return pieces.groupBy("group").applyInArrow(pack_group, schema)


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Assign pieces to bins in the given order. Return each piece's bin and offset, and each bin's capacity."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = next(capacity for capacity in by_unit_cost if capacity >= size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bins,
        offsets,
        [next(capacity for capacity in by_cost if capacity >= load) for load in loads],
    )


def _explode_copies(row_counts: DataFrame, step: int) -> DataFrame:
    """Explode each row into `copies` rows numbered by `copy`, in two stages to avoid building very large arrays."""
    chunks = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "copies", F.lit(step)))
    )
    return chunks.withColumn(
        "copy",
        F.explode(F.sequence("first", F.least("copies", F.col("first") + (step - 1)))),
    )
