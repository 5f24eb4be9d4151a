"""Content-defined chunking of byte strings, such that equal windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (k-mers). A segment is a run of
consecutive windows with the same anchor, and spans all their bytes. Every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from haulhouse.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sliding_uint64,
    positions_within_rows,
    run_starts,
    mix64,
)

_WINDOWS_PER_STEP = 1 << 15


class Segments(NamedTuple):
    """For each segment: the row index of its string, its start and end offsets in that string, and its anchor."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def split_into_segments(
    strings: RaggedArray, window: int, choices: int
) -> tuple[Segments, np.ndarray]:
    """Split strings into segments, using windows of `window` bytes that each pick an anchor from `choices` substrings.

    Fewer choices mean longer substrings, and so shorter segments that have more in common. A segment is capped at
    `window` windows, even in highly repetitive text. Also returns a mask of the segments whose anchor comes from more
    than one position, since only those can contain duplicate windows.
    """
    changes, anchors = _find_anchor_changes(strings.values, window, choices)
    limits = strings.bounds[1:] - window + 1
    splits = np.unique(
        np.concatenate(
            [changes[run_starts(anchors)], strings.bounds, limits[limits > 0]]
        )
    )
    rows = np.searchsorted(strings.bounds, splits[:-1], "right") - 1
    n_parts = np.where(splits[:-1] < limits[rows], -(-np.diff(splits) // window), 0)
    starts = np.repeat(splits[:-1], n_parts) + window * positions_within_rows(n_parts)
    rows = np.repeat(rows, n_parts)
    stops = np.minimum(starts + window, np.repeat(splits[1:], n_parts))
    first_changes, last_changes = (
        np.searchsorted(changes, windows, "right") - 1
        for windows in (starts, stops - 1)
    )
    offsets = strings.bounds[rows]
    return (
        Segments(
            rows, starts - offsets, stops + window - 1 - offsets, anchors[first_changes]
        ),
        last_changes > first_changes,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows of `data` where the leftmost minimizer changes position."""
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    prev_min = None
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = _substring_hashes(
            data[start : start + _WINDOWS_PER_STEP + window - 1], window - choices + 1
        )
        minima = _widen_windows(hashes, 1, choices, np.minimum)
        min_expires = hashes[: len(minima)] == minima
        changed = np.flatnonzero(
            np.append(
                minima[0] != prev_min, (minima[1:] != minima[:-1]) | min_expires[:-1]
            )
        )
        changes.append(start + changed)
        anchors.append(mix64(minima[changed]).view(np.int64))
        prev_min = None if min_expires[-1] else minima[-1]
    return np.concatenate(changes), np.concatenate(anchors)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    values, width = (
        (sliding_uint64(data)[:-7].copy(), 8)
        if length >= 8
        else (data.astype(np.uint64), 1)
    )
    return mix64(
        _widen_windows(
            values,
            width,
            length,
            lambda left, right: (left ^ left >> 29) * GOLDEN_RATIO_64 + right,
        )
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
