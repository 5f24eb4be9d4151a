"""Exact count metrics for detecting low-quality text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    BATCH_BYTES,
    RaggedArray,
    WordSpans,
    slice_by_size,
    byte_lengths,
    find_words,
    in_range,
    not_blank,
    dictionary_encode,
    row_sums,
    text_bytes,
)

TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in a window of eight that occurs more than once",
    "n_lines": "lines that have a word",
    "n_echoes": "words that equal the word before them",
    "n_capitals": "letters A to Z",
    "n_digits": "digits",
    "n_exclamations": "exclamation marks",
}


def text_metrics(text: Column | str) -> Column:
    """Return a struct column with the `TEXT_METRICS` of a non-null text column."""

    @F.arrow_udf(", ".join(f"{name} long" for name in TEXT_METRICS))
    def measure_texts(texts: pa.Array) -> pa.Array:
        columns = {name: np.zeros(len(texts), np.int64) for name in TEXT_METRICS}
        for rows in slice_by_size(byte_lengths(texts), BATCH_BYTES):
            for name, counts in _compute_metrics(text_bytes(texts[rows])).items():
                columns[name][rows] = counts
        return pa.record_batch(columns).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on the result.
    return measure_texts.asNondeterministic()(text)


def _compute_metrics(texts: RaggedArray) -> dict[str, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    data, words = texts.values, find_words(texts)
    word_ids = _encode_words_per_text(words)
    n_lines, n_distinct_lines = _count_lines(texts, words)
    continuation_bytes = count_per_text(data & 0xC0 == 0x80)
    return {
        "n_words": word_ids.lengths,
        "word_chars": texts.lengths
        - count_per_text(~not_blank(data))
        - continuation_bytes,
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in b"#*$%&|<>"])
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": row_sums(
            _in_repeated_windows(word_ids.values), word_ids.bounds
        ),
        "n_lines": n_lines,
        "n_echoes": row_sums(
            np.diff(word_ids.values, prepend=-1) == 0, word_ids.bounds
        ),
        "n_capitals": count_per_text(in_range(data, "A", "Z")),
        "n_digits": count_per_text(in_range(data, "0", "9")),
        "n_exclamations": count_per_text(data == ord("!")),
    }


def _encode_words_per_text(words: WordSpans) -> RaggedArray:
    """Dictionary-encode words in order of first appearance. Only equal words of the same text share an id."""
    codes = RaggedArray(dictionary_encode(words.as_binary())[0], words.bounds)
    return RaggedArray(
        dictionary_encode(codes.rows << 32 | codes.values)[0], words.bounds
    )


def _count_lines(texts: RaggedArray, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    lines = find_words(texts, lambda data: data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_first = (
        np.diff(np.maximum.accumulate(_encode_words_per_text(lines).values), prepend=-1)
        > 0
    )
    return row_sums(has_word, lines.bounds), row_sums(has_word & is_first, lines.bounds)


def _in_repeated_windows(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are part of a repeated 8-gram.

    N-grams of 2, 4 and 8 words are encoded from the ids of their halves, and can repeat only if both halves do. An
    n-gram that spans two texts never repeats, since texts share no word ids.
    """
    ngram_ids = word_ids.copy()
    repeated = np.bincount(word_ids)[word_ids] > 1
    for half_width in (1, 2, 4):
        starts = np.flatnonzero(repeated[:-half_width] & repeated[half_width:])
        pair_ids = dictionary_encode(
            ngram_ids[starts] << 32 | ngram_ids[starts + half_width]
        )[0]
        repeated = np.zeros(len(word_ids), bool)
        ngram_ids[starts], repeated[starts] = (
            pair_ids,
            np.bincount(pair_ids)[pair_ids] > 1,
        )
    for half_width in (1, 2, 4):
        repeated[half_width:] |= repeated[:-half_width].copy()
    return repeated
