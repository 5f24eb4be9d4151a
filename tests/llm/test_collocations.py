"""Test that sort-based n-gram counts and phrase ranks match a dictionary-based reference, regardless of partitioning."""

from __future__ import annotations

import re
from collections import Counter
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pytest

from haulhouse.crosscheck import render_sql
from haulhouse.llm import ngram_counts, queries
from haulhouse.llm.collocations import mine_phrases, score_weakest_splits
from haulhouse.llm.ngram_counts import SortLimits, count_ngrams
from tests.compare import assert_same_table, collect_sorted
from tests.llm.corpora import make_corpus_df, with_edge_case_rows

# Words that are prefixes of each other, contain characters that sort before space, or differ only in case (ASCII or not).
WORDS = [
    "a",
    "A",
    "ab",
    "a\x00",
    "a\x1f",
    "b",
    "é",
    "É",
    "～",
    "\U0001f69a",
    "new york",
    "new york city hall square x",
]
SEPARATORS = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\x0b", "?!", " "]
LANGUAGES = ["en", "en", None, "und", "", "e n", "日本"]


def naive_counts(documents: list[tuple], max_words: int = 5) -> Counter:
    counts = Counter()
    for lang, text in documents:
        lang, lowercase_map = "und" if lang is None else lang, str.maketrans(
            ascii_uppercase, ascii_lowercase
        )
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(lowercase_map)
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                counts.update(
                    (lang, words[start:end])
                    for end in range(start, min(start + max_words, len(words)) + 1)
                )
    return counts


def naive_phrases(documents: list[tuple], min_count: int, percent: int) -> list[tuple]:
    counts = naive_counts(documents)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= percent * counts[lang, words[start:end]]
    }
    scored, ranks = [], Counter()
    for lang, words in candidates.keys() - subsumed:
        freq, total = counts[lang, words], counts[lang, ()]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scored.append(
            (
                lang,
                " ".join(words),
                freq,
                total,
                *min((1000 * freq * total // (x * y), k, x, y) for k, x, y in splits),
            )
        )
    scored.sort(key=lambda row: (-row[4], -row[2], row[1].encode()))
    return sorted(
        (lang, ranks.update([lang]) or ranks[lang], *rest) for lang, *rest in scored
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(11)
    sizes = [*(rng.randrange(90) for _ in range(60)), 9000]
    rows = with_edge_case_rows(
        "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(size))
        for size in sizes
    )
    rows += [(None, f"{'w' * 5000} {'w' * 5000} {word}") for word in "aabb" * 2]
    languages = [rng.choice(LANGUAGES) for _ in rows]
    return make_corpus_df(spark, rows, lang=pa.array(languages)), [
        (lang, text) for lang, (_, text) in zip(languages, rows)
    ]


@pytest.mark.parametrize(
    "limits", [SortLimits(), SortLimits(40_000), SortLimits(40_000, fan_out=3)], ids=str
)
def test_ngram_counts_are_independent_of_sort_limits(corpus, limits):
    docs_df, documents = corpus
    actual = [
        ((lang, tuple(words)), count)
        for lang, words, count in count_ngrams(docs_df, 5, 2, limits).collect()
    ]
    assert sorted(actual) == sorted(
        item for item in naive_counts(documents).items() if item[1] >= 2
    )


@pytest.mark.parametrize("min_count, percent", [(3, 100), (40, 60)])
def test_phrases_match_reference(corpus, min_count, percent):
    docs_df, documents = corpus
    expected = naive_phrases(documents, min_count, percent)
    assert (
        len({(row[0], row[3], row[5]) for row in expected}) < len(expected)
        or min_count > 3
    )
    assert (
        collect_sorted(mine_phrases(docs_df, min_count, absorbed_percent=percent))
        == expected
    )


def test_counts_propagate_across_partitions_spanned_by_one_phrase(spark):
    texts = [
        f"one very common w{n} x{n % 2}. x{n % 2} w{n} and so on. " * (2 + n % 5)
        for n in range(40)
    ]
    docs_df = spark.createDataFrame(
        [(1, text) for text in texts], "doc_id long, text string"
    )
    assert collect_sorted(
        mine_phrases(docs_df, 2, absorbed_percent=3)
    ) == naive_phrases([(None, t) for t in texts], 2, 3)


def test_hot_prefix_is_split_across_range_partitions(spark):
    texts_df = spark.range(20_000, numPartitions=4).selectExpr(
        "'.' AS tag", "concat('of the w', id) AS text"
    )
    limits = SortLimits(100_000)
    runs_df = ngram_counts._range_partition_runs(
        texts_df, ngram_counts._compute_splitters(texts_df, 5, limits), 5, limits
    )
    sizes = [size for _, size in runs_df.groupBy("first").sum("n_windows").collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 5_000


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    total = 10**15 + 7
    freq = 10**13 + 1
    left = 3 * 10**14 + 1
    right = 10**14 + 3
    rows = [
        ("en", ["x", "y", "z"], freq, [total, left, right], [total, left + 1, right])
    ]
    schema = "lang string, words array<string>, count long, beginnings array<long>, endings array<long>"
    scored_df = score_weakest_splits(spark.createDataFrame(rows, schema))
    assert collect_sorted(scored_df) == [
        (
            "en",
            "x y z",
            freq,
            total,
            1000 * freq * total // (left * right),
            1,
            left,
            right,
        )
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, ""), (2, " .,\n")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_returns_no_phrases(spark, rows):
    assert mine_phrases(make_corpus_df(spark, rows), min_count=1).collect() == []


def test_sample_data_matches_duckdb(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = connection.sql(render_sql("phrase_collocations")).to_arrow_table()
    assert expected.num_rows
    assert_same_table(
        queries.phrase_collocations(spark, str(data_dir)).toArrow(), expected
    )
