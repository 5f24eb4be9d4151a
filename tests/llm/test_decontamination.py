"""Test that winnowing finds the same n-gram matches as an exhaustive search."""

from __future__ import annotations

from collections import Counter
from random import Random

import duckdb
import pytest

from haulhouse.crosscheck import render_sql
from haulhouse.llm import queries
from haulhouse.llm.decontamination import ContaminationRule, drop_contaminated
from tests.compare import assert_same_table, to_multiset, collect_sorted
from tests.llm import naive
from tests.llm.corpora import (
    make_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)

# A synthetic benchmark item.
BENCHMARK_WORDS = [f"q{index}" for index in range(40)]


def test_detects_overlaps_at_varying_lengths_and_offsets(spark, tmp_path):
    rng = Random(8)
    benchmark = [
        (2, " ".join(BENCHMARK_WORDS)),
        (10, " ".join(BENCHMARK_WORDS[20:])),
        (10, "Two, words"),
        (3, "one"),
        (4, "ha " * 14),
    ]
    benchmark += [
        (5, None),
        (6, "?!"),
        (None, "p1 p2 p3 p4 p5 p6 p7 p8 p9"),
        (7, "àéî"),
    ]
    benchmark += [(8, "ΟΔΟΣ straße"), (3, "one")]
    excerpts = [
        " ".join(BENCHMARK_WORDS[start : start + size])
        for size in (13, 12, 20)
        for start in range(41 - size)
    ]
    texts = [
        f"{generate_text(rng, i % 17)} {excerpt} {generate_text(rng, i % 11)}"
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [
        "--".join(BENCHMARK_WORDS).upper(),
        " ".join(BENCHMARK_WORDS * 2),
        "p1 p2 p3 p4 p5 p6 p7 p8 p9",
        "p1 p2 p3 p4 p5 p6 p7 p8 p0",
    ]
    rows = with_edge_case_rows([*texts, f"{generate_text(rng, 60_000)} {excerpts[0]}"])
    actual_df = queries.benchmark_contamination(
        spark, write_corpus(tmp_path, rows, benchmark)
    )
    assert to_multiset(actual_df) == Counter(
        (doc_id, *naive.measure_contamination(text, benchmark)) for doc_id, text in rows
    )


def test_sample_data_matches_duckdb(spark, data_root):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(
            render_sql("benchmark_contamination")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_contamination(spark, str(data_dir)).toArrow(), expected
    )


@pytest.mark.parametrize("gram_words", [1, 13])
def test_drops_documents_with_at_least_five_percent_overlap(spark, gram_words):
    excerpt = " ".join(BENCHMARK_WORDS[:13])
    docs_df = make_corpus_df(
        spark,
        [
            (1, excerpt + " x" * 247),
            (1, excerpt + " x" * 248),
            (None, excerpt),
            (None, "clean"),
            (2, None),
        ],
    )
    benchmark_df = spark.createDataFrame([(1, excerpt)], "item_id long, text string")
    clean_df = drop_contaminated(
        docs_df, benchmark_df, ContaminationRule(gram_words=gram_words)
    )
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, excerpt + " x" * 248),
        (2, None),
    ]
    assert clean_df.dtypes == docs_df.dtypes
