"""A run-length compressed Burrows-Wheeler transform (BWT) with the suffix array sampled at both ends of each run.

As Gagie, Navarro and Prezza show in "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded
Space" (2020), the longest common prefix (LCP) of a suffix inside a run and its neighbour is exactly one symbol shorter
than that of the preceding suffix in the text. A new match can therefore only start at a run boundary, and the more
repetitive a text is, the fewer boundaries it has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from haulhouse.llm.batches import RaggedArray, run_starts


class RunIndex(NamedTuple):
    """The symbol and length of each BWT run, and the text positions of its first and last suffix.

    `overlaps[i]` is the LCP length of run i's last suffix and the next run's first suffix.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray
    overlaps: np.ndarray

    def matching_statistics(self) -> np.ndarray:
        """Return, for each text position, the length of the longest substring starting there that occurs elsewhere.

        Uses a running maximum over the end positions of the matches that start at sampled suffixes.
        """
        match_ends = np.arange(self.lengths.sum())
        for samples in (self.first_suffixes[1:], self.last_suffixes[:-1]):
            match_ends[samples] = np.maximum(
                match_ends[samples], samples + self.overlaps
            )
        return np.maximum.accumulate(match_ends) - np.arange(len(match_ends))


def concat_with_sentinels(strings: RaggedArray) -> RaggedArray:
    """Concatenate byte strings, ending each with a unique sentinel so that no match crosses a string boundary."""
    n_strings = len(strings.lengths)
    text = np.insert(
        strings.values.astype(np.int64), strings.bounds[1:], 256 + np.arange(n_strings)
    )
    return RaggedArray(text, strings.bounds + np.arange(n_strings + 1))


def build_index(text: np.ndarray) -> RunIndex:
    """Build the run-length BWT index of a text. Its last symbol must be unique."""
    suffix_array = build_suffix_array(text)
    bwt = text[suffix_array - 1]
    bounds = np.append(np.flatnonzero(run_starts(bwt)), len(text))
    first_suffixes = suffix_array[bounds[:-1]]
    last_suffixes = suffix_array[bounds[1:] - 1]
    lcp_lengths = _common_prefix_lengths(text, last_suffixes[:-1], first_suffixes[1:])
    return RunIndex(
        bwt[bounds[:-1]], np.diff(bounds), first_suffixes, last_suffixes, lcp_lengths
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Dense ranks are recomputed only when two ranks and a position would no longer fit in one integer.
    """
    positions = np.arange(len(text))
    position_bits = len(text).bit_length()
    rank_limit = 1 << 63 - position_bits
    ranks = text
    n_ranks = int(text.max()) + 2
    prefix_length = 1
    while True:
        ranks = ranks * n_ranks + np.roll(ranks, -prefix_length)
        n_ranks = n_ranks**2
        prefix_length = 2 * prefix_length
        if n_ranks**2 <= rank_limit:
            continue
        if n_ranks <= rank_limit:
            packed = ranks << position_bits | positions
            packed.sort()
            order = packed & (1 << position_bits) - 1
            sorted_ranks = packed >> position_bits
        else:
            order = np.argsort(ranks)
            sorted_ranks = ranks[order]
        dense_ranks = np.cumsum(run_starts(sorted_ranks))
        if dense_ranks[-1] == len(text):
            return order
        ranks[order], n_ranks = dense_ranks, int(dense_ranks[-1]) + 1


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    matching = np.arange(len(left))
    offset = 0
    while len(matching):
        matching = matching[
            text[left[matching] + offset] == text[right[matching] + offset]
        ]
        lengths[matching] = offset = offset + 1
    return lengths
