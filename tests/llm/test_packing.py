"""Tests that sequence packing assigns each token exactly once and gives each bin the smallest capacity that fits."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from tokenizers import Tokenizer

from haulhouse.llm import queries
from haulhouse.llm.corpus import with_row_key, read_table
from haulhouse.llm.packing import SEQUENCE_COSTS, best_fit, pack_sequences
from tests.compare import to_multiset, collect_sorted
from tests.llm.corpora import generate_text, with_edge_case_rows, write_corpus

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def test_best_fit_uses_tightest_bin_or_opens_cheapest_then_shrinks_bins():
    costs = {4: 5, 10: 10, 20: 30}
    bins, offsets, capacities = best_fit([13, 8, 6, 3, 2], costs)
    assert (bins, offsets, capacities) == (
        [0, 1, 0, 2, 1],
        [0, 0, 13, 0, 8],
        [20, 10, 4],
    )


def test_best_fit_matches_linear_search():
    rng = Random(1)
    sizes = sorted((rng.randint(1, 20) for _ in range(300)), reverse=True)
    free_space = []
    expected = []
    for size in sizes:
        if not any(free >= size for free in free_space):
            free_space.append(10 if size <= 10 else 20)
        expected.append(
            min(
                (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
            )[1]
        )
        free_space[expected[-1]] -= size
    assert best_fit(sizes, {4: 5, 10: 10, 20: 30})[0] == expected


def test_packs_each_token_once_with_low_padding_regardless_of_partitioning(spark):
    rng = Random(2)
    rows = [(doc_id, int(rng.lognormvariate(6.3, 1.1)) + 1) for doc_id in range(3000)]
    rows += [
        (None, 7),
        (-1, None),
        (-2, 0),
        (-3, -5),
        (-4, 8192),
        (-5, 8193),
        (-6, 100_000),
        *[(-7, 300)] * 1500,
    ]
    lengths_df = spark.createDataFrame(rows, LENGTHS_SCHEMA).selectExpr(
        "*", "0 AS length", "0 AS bin_id"
    )
    packed_df = pack_sequences(lengths_df, pieces_per_group=1000)
    expected = [
        (doc_id, start, min(n_tokens - start, 8192))
        for doc_id, n_tokens in rows
        for start in range(0, n_tokens or 0, 8192)
    ]
    assert to_multiset(
        packed_df.select("doc_id", "token_start", "n_tokens")
    ) == Counter(expected)
    capacities = []
    for _, chunks in groupby(
        collect_sorted(packed_df, "bin_id", "bin_offset", "n_tokens", "capacity"),
        lambda chunk: chunk[0],
    ):
        _, offsets, sizes, reported_capacities = zip(*chunks)
        assert list(offsets) == [0, *accumulate(sizes[:-1])]
        assert set(reported_capacities) == {
            min(capacity for capacity in SEQUENCE_COSTS if capacity >= sum(sizes))
        }
        capacities.append(reported_capacities[0])
    assert (
        sum(size for _, _, size in expected) > 0.99 * sum(capacities)
        and len(set(capacities)) >= 4
    )
    assert to_multiset(
        pack_sequences(lengths_df.repartition(5), pieces_per_group=1000)
    ) == to_multiset(packed_df)


def test_sequence_packing_matches_best_fit_decreasing_reference(
    spark, tokenizer_path, tmp_path
):
    rng = Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    corpus_dir = write_corpus(
        tmp_path,
        with_edge_case_rows(
            generate_text(rng, size) for size in [*range(5, 1500, 37), 7000]
        ),
    )
    chunks, bins = [], []
    for row in with_row_key(read_table(spark, corpus_dir, "documents")).collect():
        size = len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        chunks += [
            (row.doc_id, row.row_hash, start, min(size - start, 8192))
            for start in range(0, size, 8192)
        ]
    for chunk in sorted(
        chunks,
        key=lambda chunk: (-chunk[3], chunk[0] is None, chunk[0] or 0, *chunk[1:]),
    ):
        if not any(free >= chunk[3] for free, _ in bins):
            bins.append(
                [
                    min(
                        (cost / size, size)
                        for size, cost in SEQUENCE_COSTS.items()
                        if size >= chunk[3]
                    )[1],
                    [],
                ]
            )
        best_bin = min(
            (open_bin for open_bin in bins if open_bin[0] >= chunk[3]),
            key=lambda open_bin: open_bin[0],
        )
        best_bin[:] = best_bin[0] - chunk[3], [*best_bin[1], chunk]
    expected = Counter()
    for bin_id, (_, bin_chunks) in enumerate(bins):
        *offsets, total_tokens = accumulate(
            (chunk[3] for chunk in bin_chunks), initial=0
        )
        capacity = min(size for size in SEQUENCE_COSTS if size >= total_tokens)
        expected.update(
            (*chunk, bin_id, capacity, offset)
            for chunk, offset in zip(bin_chunks, offsets)
        )
    assert to_multiset(queries.sequence_packing(spark, corpus_dir)) == expected


def test_requires_at_least_one_capacity(spark):
    with pytest.raises(ValueError, match="capacity"):
        pack_sequences(spark.createDataFrame([], LENGTHS_SCHEMA), costs={})
