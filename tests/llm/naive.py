"""Brute-force reference implementations that compute the operators' exact results."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

from tests.llm.corpora import Rows

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower(text: str | None) -> str:
    return (text or "").translate(LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(items, length: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def digest(content: str | bytes) -> str:
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in value if digit.isdigit()]
        if kind == "card":
            checksum = sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and checksum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def quality_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(sliding_windows(words, 8))
    repeated = {
        start + i
        for start, window in enumerate(sliding_windows(words, 8))
        if counts[window] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def match_license_names(text: str | None) -> tuple:
    words = extract_normalized_words(text)
    licenses = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    matches = [
        (start, licenses[w])
        for n in (2, 3)
        for start, w in enumerate(sliding_windows(words, n))
        if w in licenses
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def measure_contamination(text: str | None, benchmark: Rows) -> tuple:
    words = extract_normalized_words(text)
    matched = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        if length := min(len(extract_normalized_words(item_text)), 13):
            item_ngrams = set(
                sliding_windows(extract_normalized_words(item_text), length)
            )
            for start in (
                start
                for start, window in enumerate(sliding_windows(words, length))
                if window in item_ngrams
            ):
                matched.update(range(start, start + length))
                item_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(matched),
        len(item_ids),
        digest(",".join(sorted(item_ids))),
        bool(matched) and 20 * len(matched) >= len(words),
    )


def remove_repeated_spans(rows: Rows, length: int) -> list[tuple]:
    """Return (id, size in bytes, removed spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, length)):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        )
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(text), tuple((run[0], run[-1] + 1) for run in runs), remaining)
        )
    return results


def near_duplicate_groups(
    rows: Rows, n_words: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    """Return (id, shingle count, minimum id in its near-duplicate group) for each row."""
    tokenized = [split_on_whitespace(lower(text)) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(words, min(n_words, len(words)))) if words else set()
        for words in tokenized
    ]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and groups[i] != groups[j]
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    ids = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    return [
        (row[0], len(shingles), min(ids[group], default=None))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]
