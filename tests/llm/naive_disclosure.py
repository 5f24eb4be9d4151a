"""Brute-force reference for finding terms that disclose an entity. Tests every entity-term pair under the default policy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import regex

from tests.llm import naive
from tests.llm.corpora import Rows

TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]{4,}|[\p{L}\p{M}]+")


def extract_entities(text: str) -> set[tuple]:
    entities = set()
    for kind, start, end in naive.find_pii_spans(text):
        value = (
            text[start:end].lower()
            if kind in ("email", "ip")
            else regex.sub("[^0-9]", "", text[start:end])
        )
        prefix = {"email": value.partition("@")[0], "ip": value.rpartition(".")[0]}.get(
            kind, value
        )
        entities |= {(kind, value), (kind, prefix)}
    return entities


def is_near_duplicate(text: str, other: str) -> bool:
    left, right = (
        set(naive.sliding_windows(naive.split_on_whitespace(doc.lower()), 5))
        for doc in (text, other)
    )
    return len(left & right) >= 0.75 * max(len(left | right), 1)


def find_term_spans(rows: Rows, text_ranks: dict[str, int]) -> Counter:
    """Count (id, start, end, replacement) spans. Near-duplicate checks use each group's first text by `text_ranks`."""
    text_counts = Counter(text for _, text in rows if text)
    inverted_index = defaultdict(set)
    disclosing_forms = defaultdict(set)
    forms = {
        text: {
            form
            for term in TERM_PATTERN.findall(text.lower())
            for form in (term, term[:3] + "*")
        }
        for text in text_counts
    }
    for text in text_counts:
        for key in extract_entities(text) | forms[text]:
            inverted_index[key].add(text)

    def count_docs(texts: set[str]) -> int:
        return sum(map(text_counts.get, texts))

    for entity_texts in (
        texts
        for key, texts in inverted_index.items()
        if isinstance(key, tuple) and len(texts) > 1
    ):
        inverse_freq = len(rows) / count_docs(entity_texts)
        candidates = {
            form: inverted_index[form] for text in entity_texts for form in forms[text]
        }
        candidates = {
            form: texts
            for form, texts in candidates.items()
            if count_docs(texts)
            <= math.ceil(count_docs(entity_texts) * inverse_freq**0.200000001)
        }
        n_tested = sum(
            len(texts) > 1 and "*" not in form for form, texts in candidates.items()
        )
        for form, texts in candidates.items():
            first, *others = shared = sorted(texts & entity_texts, key=text_ranks.get)
            if (
                round(
                    math.log(
                        inverse_freq * count_docs(shared) / count_docs(texts),
                        inverse_freq,
                    ),
                    9,
                )
                < 0.8
            ):
                continue
            support = sum(not is_near_duplicate(first, other) for other in others)
            n_with_entity = len(entity_texts) - len(shared) + support
            n_with_form = count_docs(texts) - count_docs(shared) + support
            population = len(rows) - count_docs(entity_texts) + n_with_entity
            p_value_bound = (
                math.comb(n_with_entity, support)
                * math.comb(n_with_form, support)
                / math.comb(population, support)
            )
            if (
                support >= 2
                or support
                and p_value_bound * (1 if "*" in form else n_tested) <= 0.05
            ):
                for text in shared:
                    disclosing_forms[text].add(form)

    spans = Counter()
    for doc_id, text in rows:
        for term in (
            term
            for term in TERM_PATTERN.finditer(text or "")
            if term[0].lower() in disclosing_forms[text]
        ):
            if not any(
                start <= term.start() and term.end() <= end
                for _, start, end in naive.find_pii_spans(text)
            ):
                stem = term[0][:3] + "*"
                is_safe = (
                    len(term[0]) > 3 and stem.lower() not in disclosing_forms[text]
                )
                spans[doc_id, *term.span(), stem if is_safe else "[REDACTED]"] += 1
    return spans
