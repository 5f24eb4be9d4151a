"""Tests that the unigram baseline is exact and the context mixer is normalised and predicts held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pytest

from haulhouse.llm import lm_scoring, queries
from haulhouse.llm.batches import text_bytes
from haulhouse.llm.context_mixing import compute_table_cells, extract_grams
from haulhouse.llm.lm_scoring import (
    COMMON_WORD_BYTES,
    score_documents,
    partition_texts,
    train_language_model,
)
from tests.compare import collect_sorted
from tests.llm import naive, naive_mixing
from tests.llm.corpora import (
    Rows,
    make_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)

SMALL_ORDERS = (0, 2, 6)
ROWS = with_edge_case_rows(generate_text(Random(seed), 200) for seed in range(80))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_corpus_df(spark, ROWS), SMALL_ORDERS)


def baseline(train_rows: Rows, eval_rows: Rows) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return [*naive.split_on_whitespace(naive.lower(text)), " end"]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    doc_freqs = [
        (doc_id, [counts[token] for token in tokenize(text)])
        for doc_id, text in eval_rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            round(sum(math.log10((freq + 1) / smoothed_total) for freq in freqs), 4),
        )
        for doc_id, freqs in doc_freqs
    ]


def extract_baseline_scores(rows) -> Counter:
    return Counter(
        (row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 4))
        for row in rows
    )


def test_held_out_documents_are_scored_but_excluded_from_training(spark, tmp_path):
    rows = [*ROWS, (5, generate_text(Random(1), 60_000))]
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_rows = [row for row in rows if row[0] not in held_out_ids]
    actual = queries.language_model_scores(
        spark, write_corpus(tmp_path, rows)
    ).collect()
    assert extract_baseline_scores(actual) == Counter(baseline(train_rows, rows))
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {
        sum(row[1] for row in baseline(train_rows, train_rows))
    }
    assert all(-math.inf < row.score < 0 for row in actual)
    # The output of `generate_text` has an entropy of about 1.7 bits per byte.
    assert all(
        1.4 < row.bits_per_byte < 2
        for row in actual
        if row.held_out and row.n_tokens == 201
    )


@pytest.mark.parametrize("max_common_words", [1, 500])
def test_baseline_is_independent_of_word_broadcast_limit(
    spark, model, max_common_words
):
    eval_rows = with_edge_case_rows(
        generate_text(Random(seed), 50) for seed in range(100, 110)
    )
    actual = score_documents(
        make_corpus_df(spark, eval_rows), model, max_common_words
    ).collect()
    assert extract_baseline_scores(actual) == Counter(baseline(ROWS, eval_rows))


def test_broadcast_vocabulary_size_is_bounded_for_texts_without_spaces(spark):
    rng = Random(5)
    # Synthetic texts, each with one very long token.
    rows = [
        (doc_id, "".join(rng.choices("日本語の文", k=300)) + " often")
        for doc_id in range(50)
    ]
    model = train_language_model(make_corpus_df(spark, rows), (0,))
    common_words = [bytes(row.word) for row in model.common_words(1000).collect()]
    assert (
        b"often" in common_words
        and sum(map(len, common_words)) < 1000 * COMMON_WORD_BYTES < 50 * 900
    )
    assert extract_baseline_scores(
        score_documents(make_corpus_df(spark, rows), model, 1000).collect()
    ) == Counter(baseline(rows, rows))


def test_score_matches_bitwise_reference(spark, model):
    text = generate_text(Random(7), 60) + " ZEBRA quartz!"
    train_texts = [naive.lower(text).encode() for _, text in ROWS]
    bits = naive_mixing.code_length(
        naive.lower(text).encode(), train_texts, SMALL_ORDERS, model.mixer.weights
    )
    assert score_documents(
        make_corpus_df(spark, [(1, text)]), model
    ).first().score == pytest.approx(-bits * math.log10(2), 1e-3)


def test_count_tables_include_every_training_byte(model):
    grams = extract_grams(
        text_bytes(pa.array([naive.lower(text) for _, text in ROWS])), SMALL_ORDERS
    ).values
    assert len(grams) == sum(len((text or "").encode()) + 1 for _, text in ROWS)
    cells, counts = np.unique(
        compute_table_cells(grams, SMALL_ORDERS), return_counts=True
    )
    buckets = model.mixer.common
    rows, nibbles = np.nonzero(buckets.counts)
    assert np.array_equal(buckets.keys[rows] << 4 | nibbles, cells)
    assert np.array_equal(buckets.counts[rows, nibbles], counts)


def test_unseen_contexts_do_not_collide_with_training_contexts(spark):
    rng = Random(4)
    # Synthetic noise with about 250,000 letter contexts and no digit contexts.
    rows = [(i, "".join(rng.choices(ascii_lowercase, k=4000))) for i in range(100)]
    mixer = train_language_model(make_corpus_df(spark, rows)).mixer
    unseen_grams = extract_grams(
        text_bytes(pa.array(["".join(rng.choices(digits, k=500))])), mixer.contexts
    ).values[4:]
    log_odds, gates = mixer.predict(unseen_grams)
    assert not log_odds.any() and gates.max() < 2


@pytest.mark.parametrize("max_common_buckets", [0, 500])
def test_scores_are_independent_of_context_broadcast_limit(
    spark, model, max_common_buckets
):
    joined_model = train_language_model(
        make_corpus_df(spark, ROWS), SMALL_ORDERS, max_common_buckets
    )
    n_common = len(joined_model.mixer.common.keys)
    assert model.rare_buckets is None and n_common <= max_common_buckets
    assert n_common + joined_model.rare_buckets.count() == len(model.mixer.common.keys)
    assert joined_model.mixer.weights == pytest.approx(model.mixer.weights, abs=2e-5)
    docs_df = make_corpus_df(
        spark,
        with_edge_case_rows(
            generate_text(Random(seed), 50) for seed in range(100, 110)
        ),
    )
    actual, expected = (
        collect_sorted(score_documents(docs_df, lm), "score", "n_tokens")
        for lm in (joined_model, model)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-6)


@pytest.mark.parametrize(
    ("limit", "parts"),
    [(None, [7]), ("_PART_BYTES", [7, 8, 9]), ("_PART_BUCKETS", [7, 8, 9])],
)
def test_partition_texts_deduplicates_bucket_lookups_and_splits_at_either_limit(
    model, monkeypatch, limit, parts
):
    if limit:
        monkeypatch.setattr(lm_scoring, limit, 1)
    batch = pa.record_batch({"doc_id": [1], "text": ["0192837465"]})
    missing_keys = model.mixer.lacking(
        extract_grams(text_bytes(batch["text"]), SMALL_ORDERS).values
    ).tolist()
    rows = pa.Table.from_batches(
        partition_texts(3 * [batch], model.mixer, 7)
    ).to_pylist()
    lookups = [(row["part"], row["key"]) for row in rows if row["text"] is None]
    assert (
        missing_keys
        and lookups == [(part, key) for part in parts for key in missing_keys]
        and len(rows) == len(lookups) + 3
    )


def test_grams_do_not_cross_document_boundaries():
    grams = extract_grams(text_bytes(pa.array(["ab", "", "c"])), [2])
    trigrams = [gram.tobytes()[5:] for gram in grams.values]
    assert (
        trigrams == b"\xfe\xfea \xfeab ab\xff \xfe\xfe\xff \xfe\xfec \xfec\xff".split()
    )


@pytest.mark.parametrize("n_before", [0, 300])
def test_next_byte_probabilities_sum_to_one(model, n_before):
    prefix = generate_text(Random(2), 100).encode()[:n_before]
    texts = [prefix, *(prefix + bytes([byte]) for byte in range(256))]
    grams = extract_grams(text_bytes(pa.array(texts, pa.binary())), SMALL_ORDERS)
    grams_without_eos = grams._replace(
        values=np.delete(grams.values, grams.bounds[1:] - 1),
        bounds=grams.bounds - np.arange(258),
    )
    bits = model.mixer.bits(grams_without_eos)
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_mixer_prefers_text_to_noise_adapts_and_scores_documents_independently(
    spark, model
):
    rng = Random(3)
    text = generate_text(rng, 400)
    noise = "".join(rng.sample(text, len(text)))
    rows = list(enumerate([text, noise, noise[:100]]))
    bits_per_byte = collect_sorted(
        score_documents(make_corpus_df(spark, rows).coalesce(1), model),
        "doc_id",
        "bits_per_byte",
    )
    (_, text_bpb), (_, noise_bpb), (_, noise_prefix_bpb) = bits_per_byte
    assert text_bpb < 2.5 < 4 < noise_bpb < noise_prefix_bpb
    assert score_documents(
        make_corpus_df(spark, rows[:1]), model
    ).first().bits_per_byte == pytest.approx(text_bpb, rel=1e-6)


def test_model_trained_on_empty_corpus_is_uniform(spark):
    [row] = score_documents(
        make_corpus_df(spark, [(1, "ab c")]),
        train_language_model(make_corpus_df(spark, []), SMALL_ORDERS),
    ).collect()
    assert tuple(row) == pytest.approx((1, -40 * math.log10(2), 8, 3, 0, 0), abs=1e-3)
