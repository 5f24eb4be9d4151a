"""Tests that near-duplicate groups match an all-pairs comparison, regardless of the join strategy."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from haulhouse.llm import queries, set_join, shingles
from haulhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from haulhouse.llm.set_join import cheapest_boundary
from tests.compare import to_multiset, collect_sorted
from tests.llm import naive
from tests.llm.corpora import (
    mutate_text,
    make_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def make_numbered_text(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_edge_case_texts() -> list[str]:
    rng = Random(4)
    originals = [generate_text(rng, rng.choice([6, 9, 20, 60, 150])) for _ in range(40)]
    near_threshold_texts = [
        mutate_text(rng, text, rng.randint(0, 1 + len(text) // 130))
        for text in originals * 3
    ]
    common_text = generate_text(rng, 120)
    template = generate_text(rng, 30)
    common_variants = [
        mutate_text(rng, common_text, rng.randint(0, 7)) for _ in range(90)
    ]
    templated_texts = [
        f"{template} {generate_text(rng, rng.randint(3, 9))}" for _ in range(50)
    ]
    transitive_chain = [make_numbered_text("c", 3 * i, 3 * i + 30) for i in range(25)]
    threshold_cases = [
        make_numbered_text(prefix, 0, 4 + size)
        for prefix, size in zip("aabbddee", (3, 4, 75, 100, 74, 100, 2, 3))
    ]
    return [
        *originals,
        *near_threshold_texts,
        *common_variants,
        *templated_texts,
        *transitive_chain,
        *threshold_cases,
        common_text.upper(),
    ]


@pytest.mark.parametrize("boundary", [None, 0, 8, 1000])
def test_groups_are_independent_of_join_strategy_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(set_join, "TILE", 8)
    rows = with_edge_case_rows(make_edge_case_texts())
    result_df = group_near_duplicates(make_corpus_df(spark, rows), boundary=boundary)
    assert to_multiset(result_df) == Counter(naive.near_duplicate_groups(rows))


def test_cost_model_uses_subset_join_for_dense_small_sets_and_scan_for_large_sets(
    spark, monkeypatch
):
    def record_boundary(histogram):
        boundaries.append(cheapest_boundary(histogram))
        return boundaries[-1]

    rng, boundaries = Random(8), []
    short_texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 7)) for _ in range(1500)
    ]
    rows = list(
        enumerate(
            [
                *short_texts,
                make_numbered_text("w", 0, 200),
                make_numbered_text("w", 5, 205),
            ]
        )
    )
    monkeypatch.setattr(set_join, "cheapest_boundary", record_boundary)
    expected = naive.near_duplicate_groups(rows, n_words=1)
    assert to_multiset(
        group_near_duplicates(make_corpus_df(spark, rows), shingle_words=1)
    ) == Counter(expected)
    # The prefix length is 3 for the small sets and over 40 for the two large sets.
    assert (
        boundaries == [3]
        and expected[-1][2] == 1500
        and sum(row[0] != row[2] for row in expected) > 100
    )


@pytest.mark.parametrize("n_words, percent", [(1, 60), (3, 100)])
def test_custom_shingle_size_and_threshold_with_small_vocabulary(
    spark, n_words, percent
):
    rng = Random(5)
    rows = with_edge_case_rows(
        " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 9)))
        for _ in range(150)
    )
    result_df = group_near_duplicates(make_corpus_df(spark, rows), n_words, percent)
    assert to_multiset(result_df) == Counter(
        naive.near_duplicate_groups(rows, n_words, percent)
    )


def test_candidates_are_independent_of_shuffle_round_count(spark, monkeypatch):
    def collect_shingle_summaries() -> list[tuple]:
        return collect_sorted(
            shingles.shingle_documents(docs_df, 5, 75), "doc_id", "n_shingles", "digest"
        )

    docs_df = make_corpus_df(
        spark, with_edge_case_rows(make_edge_case_texts())
    ).repartition(5, "doc_id")
    single_round_result = collect_shingle_summaries()
    monkeypatch.setattr(shingles, "ROUND_BITS", 1)
    assert collect_shingle_summaries() == single_round_result and {
        digest is None for _, size, digest in single_round_result if size
    } == {True, False}


def test_posting_rows_per_batch_are_bounded_for_large_bucket_counts():
    batch = pa.record_batch(
        {"id_key": [1], "text": [make_numbered_text("w", 0, 100_004)]}
    )
    postings = shingles._build_postings(batch, 5, 75, bucket_bits=24)
    assert len(postings) <= 4096 and len(postings["keys"].flatten()) == 100_000


def test_matches_reference_on_sample_and_long_documents(spark, tmp_path, sample_texts):
    long_text = generate_text(Random(6), 90_000)
    rows = list(
        enumerate([*sample_texts, long_text, mutate_text(Random(7), long_text, 500)])
    )
    result_df = queries.near_duplicates(spark, write_corpus(tmp_path, rows))
    assert to_multiset(result_df) == Counter(naive.near_duplicate_groups(rows))


def test_cheapest_boundary_is_cost_crossover_between_subset_join_and_scan():
    assert cheapest_boundary([]) == cheapest_boundary([(30, 10, 300)]) == 0
    assert (
        cheapest_boundary(
            [(30, 10, 300), (2, 100, 50_000), (4, 100, 90_000), (3, 100, 10)]
        )
        == 4
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_numbered_text("a", 0, 50)
    other_text = make_numbered_text("b", 0, 50)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, ""),
        (9, None),
        (2, "alone"),
    ]
    docs_df = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (2, f"{text} more"),
        (2, "alone"),
        (7, other_text),
        (8, ""),
        (9, None),
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes and to_multiset(
        deduplicated_df
    ) <= to_multiset(docs_df)
