"""Tests that the run-length BWT index and repeat removal job match a brute-force substring comparison."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulhouse.llm import queries, repeats, segments
from haulhouse.llm.batches import text_bytes
from haulhouse.llm.repeats import remove_repeats
from haulhouse.llm.run_index import (
    build_index,
    build_suffix_array,
    concat_with_sentinels,
)
from tests.compare import to_multiset
from tests.llm import naive
from tests.llm.corpora import (
    mutate_text,
    make_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)

STRINGS = st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(STRINGS)
def test_index_bwt_and_matching_statistics_match_brute_force(strings):
    text = concat_with_sentinels(text_bytes(pa.array(strings))).values
    suffixes = [text[start:].tolist() for start in range(len(text))]
    suffix_array = sorted(range(len(text)), key=suffixes.__getitem__)
    index = build_index(text)
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[start - 1] for start in suffix_array
    ]
    match_lengths = [
        max((len(commonprefix([a, b])) for b in suffixes if b is not a), default=0)
        for a in suffixes
    ]
    assert index.matching_statistics().tolist() == match_lengths


def test_suffix_array_handles_input_too_large_for_packed_sort_keys():
    text = np.append(np.random.default_rng(1).integers(0, 3, 2_200_000), 256)
    raw_bytes = np.minimum(text, 255).astype(np.uint8).tobytes()
    prefixes = [
        raw_bytes[start : start + 64] for start in build_suffix_array(text)[:20_000]
    ]
    assert prefixes == sorted(prefixes)


@settings(deadline=None, database=None)
@given(STRINGS, st.integers(1, 14), st.data())
def test_each_window_belongs_to_one_segment_and_equal_windows_share_anchor(
    strings, window_size, data
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segments, "_WINDOWS_PER_STEP", 7)
        segment_columns, repeat_flags = segments.split_into_segments(
            text_bytes(pa.array(strings)),
            window_size,
            data.draw(st.integers(1, window_size)),
        )
    windows = [
        (row, offset, anchor)
        for row, start, end, anchor in zip(*segment_columns)
        for offset in range(start, end - window_size + 1)
    ]
    expected_positions = [
        (row, offset)
        for row, text in enumerate(strings)
        for offset in range(len(text) - window_size + 1)
    ]
    assert [window[:2] for window in windows] == expected_positions
    window_anchor_pairs = {
        (strings[row][offset : offset + window_size], anchor)
        for row, offset, anchor in windows
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))
    for row, start, end, _, may_repeat in zip(*segment_columns, repeat_flags):
        assert (
            may_repeat
            or max(
                Counter(
                    naive.sliding_windows(strings[row][start:end], window_size)
                ).values()
            )
            == 1
        )


@pytest.mark.parametrize(
    "length, max_per_anchor", [(200, 4096), (200, 2), (9, 3), (1, 5)]
)
def test_removed_spans_match_reference_regardless_of_anchor_splitting(
    spark, length, max_per_anchor
):
    rng = Random(12)
    passage = generate_text(rng, 70)
    common_text = generate_text(rng, 300)
    at_threshold = rng.randbytes(100).hex()
    below_threshold = rng.randbytes(100).hex()[1:]
    texts = [
        f"{generate_text(rng, 20)} {passage[rng.randrange(300) :]} {generate_text(rng, 20)}"
        for _ in range(40)
    ]
    texts += [mutate_text(rng, common_text, rng.randint(0, 5)) for _ in range(20)]
    texts += [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
    ]
    texts += [generate_text(rng, 50) * 2, "é" * 101]
    rows = with_edge_case_rows(
        [
            *texts,
            "y" * 200,
            "z" * 201,
            below_threshold[:150],
            below_threshold[150:] + ">",
        ]
    )
    result_rows = remove_repeats(
        make_corpus_df(spark, rows), length, max_per_anchor
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(naive.remove_repeated_spans(rows, length))


def test_passage_in_every_partition_is_deduplicated_before_sharding(spark, monkeypatch):
    def record_anchor_counts(
        segments_df, original_deduplicate=repeats._without_common_copies
    ):
        deduplicated_df, copy_lists = original_deduplicate(segments_df)
        anchor_counts.extend(
            count
            for _, count in deduplicated_df.dropna(subset="segment")
            .groupBy("anchor")
            .count()
            .collect()
        )
        return deduplicated_df, copy_lists

    rng, anchor_counts = Random(14), []
    single_passage = generate_text(rng, 100)
    repeated_passage = generate_text(rng, 100)
    texts = [
        *[single_passage, repeated_passage, repeated_passage] * 24,
        f"{generate_text(rng, 30)} {single_passage[100:400]}",
    ]
    docs_df = spark.range(len(texts)).select(
        F.col("id").alias("doc_id"), F.lit(texts)[F.col("id")].alias("text")
    )
    monkeypatch.setattr(repeats, "_without_common_copies", record_anchor_counts)
    result_rows = remove_repeats(
        docs_df.repartitionById(25, F.expr("int(doc_id / 3)"))
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert (
        sorted(actual) == naive.remove_repeated_spans(list(enumerate(texts)), 200)
        and max(anchor_counts) <= 2
    )


def test_matches_reference_on_sample_and_long_documents(spark, tmp_path, sample_texts):
    long_text = generate_text(Random(13), 90_000)
    rows = list(enumerate([*sample_texts, long_text + long_text[:5000]]))
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            naive.digest(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in naive.remove_repeated_spans(
            rows, 200
        )
    ]
    assert to_multiset(
        queries.repeated_passages(spark, write_corpus(tmp_path, rows))
    ) == Counter(expected)
