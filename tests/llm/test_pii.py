"""Tests for detecting and redacting PII and quasi-identifiers. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from haulhouse.llm import pii, queries
from haulhouse.llm.pii import RedactionPolicy, find_personal_data, sanitise
from tests.compare import to_multiset, collect_sorted
from tests.llm import naive, naive_disclosure
from tests.llm.corpora import (
    mutate_text,
    make_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)

PII_EDGE_CASES = [
    "😀 é a@b.co, x@y.z_w@v.uk a@b.c@d.e a@b a@b..c -@-.-",
    "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.0255 99999999999999999999.1.1.1 x10.0.0.1y 1.2.3",
    "4111 1111-1111 1111, 4111 1111 1111 1112, 4111  1111 1111 1111, 7 4111111111111111, 4222222222222, 000000000000",
    "+1 (389) 555-5010. +12345678; +123456789; +1234567890123456; ++49 30 1234567- +4222222222222",
]


def test_identifier_spans_match_regex_reference(spark, tmp_path, sample_texts):
    rng = Random(9)
    fragments = [
        *"0000125+@@..--_ (é",
        "ab",
        "25",
        "a.b",
        "4222222222222",
        "1.2.3",
        "555-50",
    ]
    noise = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    rows = with_edge_case_rows([*PII_EDGE_CASES, *noise, *sample_texts])
    expected = []
    for doc_id, text in rows:
        spans = naive.find_pii_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in naive.PII_PATTERNS]
        encoded_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, naive.digest(encoded_spans), encoded_spans))
    actual = queries.personal_data(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(
        (*row[:-1], row.spans.partition(",term:")[0]) for row in actual
    ) == Counter(expected)


def test_long_inputs_do_not_overflow_stack_or_hang(spark):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "é 10.0.0.1 " * 20_000,
    ]
    redacted = collect_sorted(
        sanitise(make_corpus_df(spark, list(enumerate(texts)))), "doc_id", "text"
    )
    assert [text for _, text in redacted] == [*texts[:3], "[EMAIL]", "é [IP] " * 20_000]


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    """Only "Harbourmaster" and "Zyx" correlate with the email. The first has a common prefix; the second does not."""
    rng = Random(10)
    background = [f"the hard work of {generate_text(rng, 5)}" for _ in range(200)]
    mentions = [f"{i} Harbourmaster Zyx of the ann@example.com" for i in range(3)]
    duplicates = ["Quokka bob@example.com"] * 5
    term_only_text = "Zyx alone"
    distant_mention = mentions[0] + " the" * 50 + " zyx"
    docs_df = make_corpus_df(
        spark,
        list(
            enumerate(
                [*mentions, distant_mention, *duplicates, term_only_text, *background]
            )
        ),
    )
    redacted = [text for _, text in collect_sorted(sanitise(docs_df), "doc_id", "text")]
    assert redacted[:3] == [f"{i} Har* [REDACTED] of the [EMAIL]" for i in range(3)]
    assert redacted[3:] == [
        redacted[0] + " the" * 50 + " [REDACTED]",
        *["Quokka [EMAIL]"] * 5,
        term_only_text,
        *background,
    ]
    [spans] = (
        find_personal_data(docs_df, RedactionPolicy(max_disclosure=1.0))
        .filter("doc_id = 0")
        .select("spans")
        .first()
    )
    assert list(map(tuple, spans)) == [
        ("email", 27, 42, "[EMAIL]"),
        ("term", 2, 15, "Har*"),
    ]


def test_redacts_correlated_name_at_any_distance_from_email(spark):
    """One name is never adjacent to its email address; the other is adjacent in only some documents."""
    gap = " the" * 100
    mentions = [f"Zyx {i}{gap} ann@example.com" for i in range(3)]
    mentions += [f"{i} Qov{gap * (i > 2)} bob@example.com" for i in range(20)]
    background = [f"{i} the" for i in range(200)]
    redacted = collect_sorted(
        sanitise(make_corpus_df(spark, list(enumerate([*mentions, *background])))),
        "doc_id",
        "text",
    )
    expected = [
        re.sub("Zyx|Qov", "[REDACTED]", re.sub(r"\S+@\S+", "[EMAIL]", text))
        for text in mentions
    ]
    assert [text for _, text in redacted] == [*expected, *background]


def test_redacts_term_exactly_at_disclosure_threshold(spark):
    """For an email in 3 of 96 documents, a term in those plus 3 others has disclosure 0.8; with 4 others it is lower."""
    texts = (
        [f"{i} Zyx Qov ann@example.com" for i in range(3)]
        + ["Zyx"] * 3
        + ["Qov"] * 4
        + ["the"] * 86
    )
    redacted_df = sanitise(make_corpus_df(spark, list(enumerate(texts))))
    assert redacted_df.filter("doc_id = 0").first().text == "0 [REDACTED] Qov [EMAIL]"


def test_two_cooccurrences_trigger_redaction_only_if_significant(spark):
    """A rare word can co-occur twice by chance with an address in 20% of documents, or one seen with many rare words."""
    correlated_texts = ["Zyx once ann@example.com", "Zyx ann@example.com"]
    frequent_ip_texts = [f"{i} {'Qov' * (i < 2)} 10.0.0.1" for i in range(60)]
    rare_words = [consonant + vowel for consonant in "bcdfg" for vowel in "aeiou"]
    rare_word_texts = [
        f"Wum {' '.join(rare_words)} 10.0.0.2",
        "Wum 10.0.0.2",
        *rare_words,
    ]
    other_texts = [
        *frequent_ip_texts,
        *rare_word_texts,
        *(f"{i} the" for i in range(200)),
    ]
    redacted = collect_sorted(
        sanitise(
            make_corpus_df(spark, list(enumerate([*correlated_texts, *other_texts])))
        ),
        "doc_id",
        "text",
    )
    assert [text for _, text in redacted[:2]] == [
        "[REDACTED] once [EMAIL]",
        "[REDACTED] [EMAIL]",
    ]
    assert [text for _, text in redacted[2:]] == [
        re.sub(r"10\.0\.0\.\d", "[IP]", text) for text in other_texts
    ]


def test_term_spans_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(pii, "TILE", 2)
    rng, texts = Random(2), []
    people = [
        (f"{user}@{{}}.example", f"10.{n // 2}.0.{n}", user * 2, f"77{n:02}")
        for n, user in enumerate("bcdfgklm")
    ]
    for _ in range(400):
        details = [
            detail
            for person in rng.sample(people, rng.choice([0] * 9 + [1, 3]))
            for detail in person
        ]
        sampled_details = [
            detail.format(rng.randrange(3)) for detail in details if rng.random() < 0.6
        ]
        texts.append(" ".join([generate_text(rng, 25), *sampled_details]))
    texts += [
        mutate_text(rng, text, rng.randint(0, 1))
        for text in texts
        if "@" in text and rng.random() < 0.4
    ]
    rows = with_edge_case_rows(texts)
    docs_df = make_corpus_df(spark, rows)
    expected = naive_disclosure.find_term_spans(
        rows, dict(docs_df.selectExpr("text", "xxhash64(text)").collect())
    )
    result_df = (
        find_personal_data(docs_df)
        .selectExpr("doc_id", "inline(spans)")
        .filter("kind = 'term'")
        .drop("kind")
    )
    assert to_multiset(result_df) == expected and len(expected) > 50


def test_near_duplicates_count_once_but_badge_number_linked_to_email_local_part_is_redacted(
    spark,
):
    rng = Random(3)
    note = " ".join(
        f"rare{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    )
    near_duplicates = [f"{note} on day {day} press@example.com" for day in range(3)]
    badge_texts = [
        f"{i} badge 48213 ann@{host}.example" for i, host in enumerate("uvwxy")
    ]
    background = [f"badge on day {generate_text(rng, 5)}" for _ in range(200)]
    redacted = collect_sorted(
        sanitise(
            make_corpus_df(
                spark, list(enumerate([*near_duplicates, *badge_texts, *background]))
            )
        ),
        "doc_id",
        "text",
    )
    assert [text for _, text in redacted[:3]] == [
        f"{note} on day {day} [EMAIL]" for day in range(3)
    ]
    assert [text for _, text in redacted[3:8]] == [
        f"{i} badge [REDACTED] [EMAIL]" for i in range(5)
    ]


def test_long_logs_with_same_users_generate_few_candidate_pairs(spark, monkeypatch):
    def record_pair_count(*dfs, original_pairs=pii._pairs):
        pair_counts.append(original_pairs(*dfs).count())
        return original_pairs(*dfs)

    pair_counts = []
    lines = [f"10.1.{n // 250}.{n % 250} u{n:05}" for n in range(20_000)]
    logs = ["\n".join(Random(seed).sample(lines, len(lines))) for seed in range(3)]
    monkeypatch.setattr(pii, "_pairs", record_pair_count)
    redacted = collect_sorted(
        sanitise(make_corpus_df(spark, list(enumerate([*logs, *["other"] * 50])))),
        "doc_id",
        "text",
    )
    assert {text for _, text in redacted[:3]} == {
        "\n".join(["[IP] [REDACTED]"] * 20_000)
    } and pair_counts == [6]


def test_sanitise_handles_overlapping_spans_protected_names_and_rows_without_pii(spark):
    rows = [
        (1, "\ufeffa +4222222222222 b"),
        (1, "1.2.3.4@x.io\ufeff😀"),
        (None, "ADA L. and Adam"),
        (2, None),
        (3, ""),
    ]
    docs_df = make_corpus_df(spark, [*rows, rows[0]])
    redacted_df = sanitise(docs_df, RedactionPolicy(protected_names=("Ada", "Ada L.")))
    expected = [
        (None, "[NAME] and Adam"),
        (1, "[EMAIL]\ufeff😀"),
        *[(1, "\ufeffa [PHONE] b")] * 2,
        (2, None),
        (3, ""),
    ]
    assert collect_sorted(redacted_df, "doc_id", "text") == expected
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in redacted_df.collect()
    )
    assert redacted_df.dtypes == docs_df.dtypes and to_multiset(
        redacted_df.drop("text", "n_chars")
    ) == to_multiset(docs_df.drop("text", "n_chars"))
