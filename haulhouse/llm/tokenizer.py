"""Batch tokenization that produces exactly the same token IDs as calling the tokenizer library on whole texts.

Texts are split at boundaries that no token can span: before whitespace or punctuation that ends a word. Most pieces
are common words, so deduplicating them lets the library encode each distinct piece once and avoids long inputs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulhouse.llm.batches import (
    RaggedArray,
    slice_by_size,
    lengths_to_bounds,
    byte_lengths,
    in_range,
    not_blank,
    dictionary_encode,
    row_sums,
    text_bytes,
)

# Batch sizes in bytes: text per cache lookup, and uncached pieces per tokenizer call.
TEXT_BYTES = 4 << 20
CALL_BYTES = 1 << 13
# Memory limit for each worker's piece cache. A full cache accepts no new entries.
REMEMBERED_BYTES = 48 << 20

_PUNCTUATION = ",."
# Non-ASCII code points that Unicode classifies, or used to classify, as whitespace.
_UNICODE_WHITESPACE = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Tokenizer pipeline steps known to process each side of a split point independently.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Broadcastable wrapper for a tokenizers `.json` file or a SentencePiece `.model` file.

    Applies no special tokens, truncation or padding. Texts are encoded whole unless splitting is known to be safe
    for the tokenizer.
    """

    def __init__(self, path: str) -> None:
        self._model = Path(path).read_bytes()
        self._is_json = Path(path).suffix == ".json"
        self.cuts_texts = self._is_json and _preserves_word_boundaries(
            json.loads(self._model)
        )
        self._known_pieces = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def highest_id(self) -> int:
        if self._is_json:
            return max(Tokenizer.from_buffer(self._model).get_vocab().values())
        return SentencePieceProcessor(model_proto=self._model).vocab_size() - 1

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pieces, token_ids = self._look_up(texts)
        return row_sums(
            token_ids.value_lengths().to_numpy()[pieces.values], pieces.bounds
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text."""
        pieces, token_ids = self._look_up(texts)
        offsets = token_ids.offsets.to_numpy()
        starts = offsets[pieces.values]
        lengths = offsets[pieces.values + 1] - starts
        bounds = lengths_to_bounds(lengths)
        token_indices = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
        return RaggedArray(
            token_ids.values.to_numpy()[token_indices], bounds[pieces.bounds]
        )

    def _look_up(self, texts: pa.Array) -> tuple[RaggedArray, pa.ListArray]:
        """Return the piece indices of each text and the token IDs for each index, encoding any uncached pieces."""
        data, bounds = text_bytes(texts)
        split_points = (
            find_safe_split_points(data, bounds)
            if self.cuts_texts
            else np.unique(bounds)
        )
        codes, unique_pieces = dictionary_encode(
            RaggedArray(data, split_points).as_binary()
        )
        cached_codes = (
            pc.index_in(self._known_pieces, value_set=unique_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[cached_codes[cached_codes >= 0]] = np.flatnonzero(
            cached_codes >= 0
        )
        uncached = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
            len(uncached)
        )
        batches = slice_by_size(byte_lengths(uncached), CALL_BYTES)
        token_ids = pa.concat_arrays(
            [
                self._known_ids,
                *(self._call_library(uncached[batch]) for batch in batches),
            ]
        )
        if (
            self._known_pieces.nbytes + uncached.nbytes + token_ids.nbytes
            <= REMEMBERED_BYTES
        ):
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, uncached]),
                token_ids,
            )
        return (
            RaggedArray(cache_indices[codes], np.searchsorted(split_points, bounds)),
            token_ids,
        )

    def _call_library(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(pieces)
        buffer = data.tobytes()
        ids = self._library(
            [
                str(buffer[start:end], "utf-8", "replace")
                for start, end in pairwise(offsets.tolist())
            ]
        )
        bounds = lengths_to_bounds(np.fromiter(map(len, ids), np.int64))
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.uint32), bounds
        ).as_lists()

    @cached_property
    def _library(self) -> Callable[[list[str]], list[list[int]]]:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._model, num_threads=1).encode
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda pieces: [
            enc.ids
            for enc in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        ]


def find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries, ASCII whitespace after non-whitespace, and punctuation after a-z."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ~not_blank(data[1:]) & (data[:-1] > ord(" "))
    after_non_ascii = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    prev_bytes = sum(
        data.take(after_non_ascii - i, mode="clip").astype(np.int64) << 8 * (i - 1)
        for i in (1, 2, 3)
    )
    utf8_spaces = [
        int.from_bytes(chr(code_point).encode()) for code_point in _UNICODE_WHITESPACE
    ]
    is_split[
        after_non_ascii[
            np.isin(prev_bytes, utf8_spaces) | np.isin(prev_bytes & 0xFFFF, utf8_spaces)
        ]
    ] = False
    is_split[1:-1] |= np.logical_or.reduce(
        [data[1:] == ord(c) for c in _PUNCTUATION]
    ) & in_range(data[:-1], "a", "z")
    is_split[bounds] = True
    return np.flatnonzero(is_split)


def _preserves_word_boundaries(config: dict) -> bool:
    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            config[section].get(list_key, [config[section]])
            if config.get(section)
            else []
        )

    def matches_any(step: dict, allowlist: list[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in allowlist)

    return (
        all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            matches_any(step, _WORD_SPLITTERS)
            for step in get_steps("pre_tokenizer", "pretokenizers")[:1]
        )
        and not any(
            t["rstrip"] or re.search(rf"[\s{_PUNCTUATION}]", t["content"])
            for t in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
