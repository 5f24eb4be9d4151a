"""Tests for exact license name matching and fuzzy license notice matching."""

from __future__ import annotations

from collections import Counter
from difflib import SequenceMatcher
from random import Random

import pytest

from haulhouse.llm import queries
from haulhouse.llm.license_templates import CC_TERMS, NOTICES, Template
from haulhouse.llm.licenses import scan_licenses
from tests.compare import to_multiset, collect_sorted
from tests.llm import naive
from tests.llm.corpora import (
    make_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def test_license_name_detection_matches_reference(spark, tmp_path, sample_texts):
    rng = Random(11)
    words = [
        "MIT",
        "mit",
        "License",
        "license,",
        "Apache",
        "general",
        "public",
        "élicense",
        "x",
        "-",
    ]
    random_texts = [
        " ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)
    ]
    long_text = generate_text(rng, 90_000) + " MIT_License"
    rows = with_edge_case_rows(
        ["mit license " * 3, "mit", "license", *random_texts, *sample_texts, long_text]
    )
    actual = queries.license_scan(spark, write_corpus(tmp_path, rows)).toArrow()
    assert to_multiset(actual.select(range(6))) == Counter(
        (doc_id, *naive.match_license_names(text)) for doc_id, text in rows
    )
    for row in actual.to_pylist():
        assert {"", *row["base_labels"].split(",")} <= {"", *row["labels"].split(",")}
        assert row["score"] == (1 if row["labels"] else 0)


def test_notice_matching_tolerates_edits_but_not_reordering_or_heavy_truncation(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [
        ["before", *words, "after"],
        [*words[:10], "new", "new", *words[10:25], *words[27:]],
        words * 2,
        [
            word
            for offset in range(0, 40, 8)
            for word in words[offset + 4 : offset + 8] + words[offset : offset + 4]
        ],
        words[:27],
        words[:28],
    ]
    result_df = scan_licenses(
        make_corpus_df(spark, list(enumerate(map(" ".join, texts)))),
        [Template("own", " ".join(words))],
    )
    spans = [
        [(m.start, m.end, m.score) for m in matches]
        for _, matches in collect_sorted(result_df, "doc_id", "matches")
    ]
    assert spans == [
        [(1, 41, 1)],
        [(0, 40, 38 / 40)],
        [(0, 40, 1), (40, 80, 1)],
        [],
        [],
        [(0, 28, 0.7)],
    ]


def test_each_notice_matches_only_its_own_label(spark):
    result_df = scan_licenses(
        make_corpus_df(
            spark, [(doc_id, notice.text) for doc_id, notice in enumerate(NOTICES)]
        ),
        NOTICES,
    )
    assert collect_sorted(result_df, "doc_id", "matches.label") == list(
        enumerate([notice.label] for notice in NOTICES)
    )


def test_distinguishes_license_variants(spark):
    notice = "Photo: this work is licensed under the Creative Commons {} 4.0 International License."
    expected = {
        notice.format(name): [f"cc-{terms.lower()}"] for terms, name in CC_TERMS.items()
    }
    expected |= {f"(CC {terms} 4.0)": [f"cc-{terms.lower()}"] for terms in CC_TERMS}
    expected |= {
        notice.format("Attribution-NoSuchTerms"): [],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl"],
        "# SPDX-License-Identifier: LGPL-2.0-only": ["lgpl"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache", "mit"],
    }
    actual = collect_sorted(
        scan_licenses(make_corpus_df(spark, list(enumerate(expected)))),
        "doc_id",
        "matches.label",
    )
    assert [sorted(set(labels)) for _, labels in actual] == list(expected.values())


def test_scores_edited_notices_by_matching_blocks_and_breaks_ties_by_template_order(
    spark,
):
    rng = Random(5)
    words = [f"w{i}" for i in range(40)]
    texts = [
        [
            rng.choices([[word], [], ["x"], [word, "x"]], [33, 1, 1, 1])[0]
            for word in words
        ]
        for _ in range(60)
    ]
    texts, expected = [sum(parts, []) for parts in texts], []
    for text in texts:
        blocks = [
            block
            for block in SequenceMatcher(None, text, words).get_matching_blocks()
            if block.size >= 3
        ]
        start = blocks[0].a
        end = blocks[-1].a + blocks[-1].size
        score = sum(block.size for block in blocks) / max(40, end - start)
        expected.append([(start, end, 0, "first", score)] if score >= 0.7 else [])
    duplicate_templates = [
        Template(label, " ".join(words)) for label in ("first", "second")
    ]
    actual = collect_sorted(
        scan_licenses(
            make_corpus_df(spark, list(enumerate(map(" ".join, texts)))),
            duplicate_templates,
        ),
        "doc_id",
        "matches",
    )
    assert [list(map(tuple, matches)) for _, matches in actual] == expected


def test_returns_one_match_per_notice_in_large_document(spark):
    credits_text = (
        f"Photo by someone or other, taken somewhere. {NOTICES[-1].text}.\n" * 8000
    )
    [(labels,)] = collect_sorted(
        scan_licenses(make_corpus_df(spark, [(1, credits_text)])), "matches.label"
    )
    assert labels == [NOTICES[-1].label] * 8000


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(
            make_corpus_df(spark, []), [Template("own", "a b"), Template("none", "...")]
        )
