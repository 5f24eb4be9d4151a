"""Vectorized array helpers for text processing tasks: size-bounded batching, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a batch's working arrays fit in the CPU cache.
BATCH_BYTES = 1 << 19
# Fixed per-row overhead, so that a batch of empty texts is also bounded.
ROW_BYTES = 16

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in one flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def as_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )


class WordSpans(NamedTuple):
    """Byte offsets of the words in `data`. Text i has the word indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def as_binary(self) -> pa.Array:
        words_and_gaps = RaggedArray(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.as_binary().take(2 * np.arange(len(self.starts)))

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        offsets = 8 * positions_within_rows(n_chunks)
        chunks = sliding_uint64(self.data)[np.repeat(self.starts, n_chunks) + offsets]
        chunk_bounds = lengths_to_bounds(n_chunks)
        chunks[chunk_bounds[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
        hash_sums = row_sums(
            mix64(chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            chunk_bounds,
            np.uint64,
        )
        return RaggedArray(mix64(hash_sums + lengths.view(np.uint64)), self.bounds)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(n)` for each n in `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `max_size`. An oversized row gets its own slice."""
    # Set here because every task calls this function. Arrow's default allocator retains freed memory NumPy cannot reuse.
    pa.set_memory_pool(pa.system_memory_pool())
    bounds = lengths_to_bounds(sizes + ROW_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split Spark's batches, which are sized by row count, into batches with at most `max_bytes` in `column`."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy byte view of non-null string or binary values."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def in_range(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    return data - np.uint8(ord(min_char)) <= ord(max_char) - ord(min_char)


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    return RaggedArray(
        texts.values | in_range(texts.values, "A", "Z") * np.uint8(32), texts.bounds
    )


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~in_range(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are digits, lowercase a-z or part of a non-ASCII character."""
    return in_range(data, "0", "9") | in_range(data, "a", "z") | (data >= 0x80)


def find_words(
    texts: RaggedArray, is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank
) -> WordSpans:
    """Tokenize texts into maximal runs of bytes matching `is_word_byte`, without crossing text boundaries."""
    word_mask = is_word_byte(texts.values)
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(texts.values, starts, ends, np.searchsorted(starts, texts.bounds))


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance. Return the indices and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each offset as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * _SPLITMIX[0]
    values ^= values >> 27
    values *= _SPLITMIX[1]
    values ^= values >> 31
    return values
