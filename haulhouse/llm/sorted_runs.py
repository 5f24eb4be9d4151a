"""Sorted runs of word windows: the per-task data of the external sort in `ngram_counts`.

Every word ends with a space and contains no other, so no word is a prefix of another. Sorting windows word by word
therefore matches sorting their concatenated bytes, and all windows with the same leading words are contiguous.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulhouse.llm.batches import (
    RaggedArray,
    lengths_to_bounds,
    dictionary_encode,
    run_starts,
    text_bytes,
)

# Padding for windows with fewer words than the window width.
NO_WORD = b" "


class Run(NamedTuple):
    """Dictionary-encoded word windows. Window i has the words `words[ids[:, i]]` and occurs `counts[i]` times."""

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def new_prefixes(self) -> np.ndarray:
        """Flag each position of each window where the prefix ending there differs from the previous window's."""
        differs = np.ones(self.ids.shape, bool)
        differs[:, 1:] = self.ids[:, 1:] != self.ids[:, :-1]
        for position in range(1, len(differs)):
            differs[position] |= differs[position - 1]
        return differs


def merged(runs: Sequence[Run]) -> Run:
    """Merge possibly unsorted runs into one run of distinct windows in byte order, summing their counts."""
    codes, words = dictionary_encode(pa.concat_arrays([run.words for run in runs]))
    word_order = pc.sort_indices(words).to_numpy()
    ranks = np.empty(len(words), np.int32)
    ranks[word_order] = np.arange(len(words))
    ranks_by_run = np.split(
        ranks[codes], lengths_to_bounds([len(run.words) for run in runs])[1:-1]
    )
    ids = np.hstack(
        [run_ranks.take(run.ids) for run_ranks, run in zip(ranks_by_run, runs)]
    )
    keys = _sort_keys(ids)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_starts(keys[order]))
    counts = np.add.reduceat(
        np.concatenate([run.counts for run in runs])[order], group_starts
    )
    return Run(words.take(word_order), ids.take(order[group_starts], axis=1), counts)


def _sort_keys(ids: np.ndarray) -> np.ndarray:
    """Return an integer sort key for each window. Keys are replaced by their dense ranks before they would overflow."""
    keys = np.zeros(ids.shape[1], np.int64)
    for word_ids in ids:
        min_id = word_ids.min()
        span = int(np.ptp(word_ids)) + 1
        if (int(keys.max()) + 1) * span >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * span + (word_ids - min_id)
    return keys


def split_run(run: Run, splitters: Sequence[bytes]) -> Iterator[tuple[int, Run]]:
    """Range-partition a sorted run on ascending `splitters`, yielding (partition id, run) for each non-empty range."""
    words = run.words.to_numpy(zero_copy_only=False)
    bounds = [0]
    windows = range(len(run.counts))
    for splitter in splitters:
        bounds.append(
            bisect_left(
                windows,
                splitter,
                bounds[-1],
                key=lambda i: b"".join(words[run.ids[:, i]]),
            )
        )
    for partition_id, (start, end) in enumerate(pairwise([*bounds, len(windows)])):
        if start < end:
            yield partition_id, Run(
                run.words, run.ids[:, start:end], run.counts[start:end]
            )


def pack_run(run: Run) -> dict:
    """Serialize and compress a sorted run with front coding: a window omits the prefix shared with the previous one."""
    is_new = run.new_prefixes()
    n_shared = (~is_new).sum(axis=0, dtype=np.uint8)
    payload = b"".join(
        [
            run.counts.astype("<i8"),
            n_shared,
            text_bytes(run.words.take(run.ids[is_new])).values,
        ]
    )
    return {
        "n_windows": len(run.counts),
        "n_bytes": len(payload),
        "run": pa.compress(payload, "zstd", asbytes=True),
    }


def unpack_run(row: dict, width: int) -> Run:
    payload = np.frombuffer(pa.decompress(row["run"], row["n_bytes"], "zstd"), np.uint8)
    n = row["n_windows"]
    counts, n_shared, text = np.split(payload, [8 * n, 9 * n])
    words = RaggedArray(
        text, np.append(0, np.flatnonzero(text == ord(" ")) + 1)
    ).as_binary()
    ids = (
        np.cumsum(np.arange(width)[:, None] >= n_shared, dtype=np.int32).reshape(
            width, n
        )
        - 1
    )
    return Run(words, ids, counts.view("<i8"))


def count_prefixes(run: Run, min_count: int) -> Iterator[pa.RecordBatch]:
    """Yield the joined words (`gram`) and `count` of each prefix that occurs at least `min_count` times in a sorted run.

    Prefixes of the first and last window are emitted regardless of count, since they may continue in an adjacent run.
    """
    is_word = pc.not_equal(run.words, NO_WORD).to_numpy(zero_copy_only=False)
    for position, is_new in enumerate(run.new_prefixes()):
        starts = np.flatnonzero(is_new)
        totals = np.add.reduceat(run.counts, starts)
        mask = totals >= min_count
        mask[[0, -1]] = True
        mask[mask] = is_word[run.ids[position, starts[mask]]]
        words = (
            run.words.take(ids)
            for ids in run.ids[: position + 1].take(starts[mask], axis=1)
        )
        ngrams = pc.binary_join_element_wise(*words, pa.scalar(b"", run.words.type))
        yield pa.record_batch({"gram": ngrams.cast(pa.binary()), "count": totals[mask]})
