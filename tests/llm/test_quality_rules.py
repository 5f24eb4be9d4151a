"""Tests that quality counts are exact and certified cutoffs meet their false rejection bound on unseen documents."""

from __future__ import annotations

from collections import Counter
from math import comb
from random import Random

import pytest

from haulhouse.llm import queries
from haulhouse.llm.quality import (
    PENALTIES,
    binomial_upper_bound,
    certify_cutoffs,
    drop_low_quality_documents,
    evaluate_quality,
)
from tests.compare import to_multiset, collect_sorted
from tests.llm import naive
from tests.llm.corpora import (
    make_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def test_counts_and_base_rules_without_labels(spark, tmp_path, sample_texts):
    eight_gram = "a b c d e f g h"
    filler = [f"w{i}" for i in range(60)]
    threshold_cases = [
        " ".join(filler[:19]),
        " ".join(filler[:20]),
        f"{eight_gram} a b c d e f g",
        eight_gram,
        eight_gram,
    ]
    threshold_cases += [
        " ".join([eight_gram, eight_gram, eight_gram, *filler[:size]])
        for size in (55, 56)
    ]
    rows = with_edge_case_rows(
        [*threshold_cases, *sample_texts, generate_text(Random(1), 120_000)]
    )
    counts = [(doc_id, *naive.quality_counts(text)) for doc_id, text in rows]
    result_df = queries.quality_rules(spark, write_corpus(tmp_path, rows))
    assert to_multiset(result_df) == Counter((*c, not c[-1], "") for c in counts)


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 59), (3, 100), (40, 1000)])
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    tail_probability = sum(
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail_probability == pytest.approx(0.05, abs=1e-8)


def test_binomial_upper_bound_edge_cases():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(5, 5, 0.05) == 1
    assert binomial_upper_bound(10**6, 10**8, 0.05) == pytest.approx(
        0.01 + 1.645 * (0.0099 / 10**8) ** 0.5, abs=1e-7
    )


def test_cutoffs_apply_only_to_certified_strata(spark):
    """Symbols indicate low quality in the "en" and null strata but are normal in "math". "rare" has too few labels."""
    rng = Random(3)
    rows = []
    strata = []
    quality_labels = []
    for stratum, size in (("en", 1600), (None, 800), ("math", 400), ("rare", 60)):
        for _ in range(size):
            text, is_good = (
                generate_text(rng, 40),
                rng.random() < 0.7 or stratum == "math",
            )
            has_symbols = not is_good or stratum == "math" and rng.random() < 0.15
            rows.append((len(rows), text.replace(" ", "## ") if has_symbols else text))
            strata.append(stratum)
            quality_labels.append(is_good)
    label_rows = [
        (doc_id, int(quality_labels[doc_id])) for doc_id in range(0, len(rows), 2)
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[-30:] * 20, (None, 1), (1, None)],
        "doc_id long, quality int",
    )
    docs_df = make_corpus_df(spark, rows, lang=strata)

    certified = certify_cutoffs(docs_df, labels_df).collect()
    assert {row.stratum for row in certified} == {"en", None}
    for row in certified:
        assert (
            row.bound
            == binomial_upper_bound(row.n_rejected, row.n_good, (1 - 0.95) / 4)
            <= 0.05
        )
    accepted_ids = {
        row.doc_id
        for row in evaluate_quality(docs_df, labels_df).filter("kept").collect()
    }
    held_out_counts = Counter(
        (strata[i], quality_labels[i], i in accepted_ids)
        for i in range(1, len(rows), 2)
    )
    for stratum in ("en", None):
        assert (
            held_out_counts[stratum, True, False]
            <= 0.05 * held_out_counts[stratum, True, True]
            and not held_out_counts[stratum, False, True]
        )
    assert not any(
        held_out_counts[stratum, is_good, False]
        for stratum in ("math", "rare")
        for is_good in (True, False)
    )
    assert to_multiset(drop_low_quality_documents(docs_df, labels_df)) == Counter(
        row for row in to_multiset(docs_df) if row[0] in accepted_ids
    )


def test_unstratified_cutoff_matches_exhaustive_search(spark):
    """The texts differ only in symbol ratio, and the distributions for good and bad documents overlap."""
    rng, rows, quality_labels = Random(6), [], []
    for doc_id in range(1500):
        quality_labels.append(rng.random() < 0.6)
        n_symbols = min(
            max(round(rng.gauss(8 if quality_labels[-1] else 28, 6)), 0), 50
        )
        words = [
            "".join(rng.choices("bcdfgklmnprst", k=7)) + "a#"[i < n_symbols]
            for i in range(50)
        ]
        rows.append((doc_id, " ".join(words)))
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    train_samples, held_out_samples = [], []
    for doc_id, text, fold in docs_df.selectExpr(
        "*", "pmod(xxhash64(text), 3)"
    ).collect():
        (held_out_samples if fold else train_samples).append(
            (-(-1000 * text.count("#") // 400), quality_labels[doc_id])
        )

    good_ratios, cutoff, certified = (
        [ratio for ratio, is_good in held_out_samples if is_good],
        1000,
        [],
    )
    for penalty in PENALTIES:
        gains = [
            sum(
                -penalty if is_good else 1
                for ratio, is_good in train_samples
                if ratio > candidate
            )
            for candidate in range(130)
        ]
        best_cutoffs = [
            candidate
            for candidate, gain in enumerate(gains)
            if gain == max(gains) > penalty
        ]
        cutoff = min([cutoff, *best_cutoffs[len(best_cutoffs) // 2 :][:1]])
        n_rejected = sum(ratio > cutoff for ratio in good_ratios)
        if (
            sum(
                comb(len(good_ratios), k) * 0.05**k * 0.95 ** (len(good_ratios) - k)
                for k in range(n_rejected + 1)
            )
            <= 0.05
        ):
            certified.append(
                (None, [cutoff] + [1000] * 7, n_rejected, len(good_ratios))
            )
    labels_df = spark.createDataFrame(
        list(enumerate(map(int, quality_labels))), "doc_id long, quality int"
    )
    assert (
        collect_sorted(certify_cutoffs(docs_df, labels_df).drop("bound"))
        == certified[-1:]
        and certified[-1][2] > 0
    )
