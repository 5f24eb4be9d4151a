"""Bitwise text prediction with logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each predictor looks up counts for an exact context: the last few bytes plus the current byte's preceding bits. Their
log-odds are combined using one of several trained weight sets, which a gate selects by context frequency. While a text
is scored, online gradient descent updates those weights and an adaptive map that refines the mixed log-odds.

A *gram* is a byte and its preceding bytes, packed as a little-endian integer with the latest byte most significant.
All log-odds refer to the observed next bit. This is valid because every stage is an odd function of the log-odds.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from haulhouse.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    lengths_to_bounds,
    sliding_uint64,
    not_blank,
    run_starts,
)

# Context length of each predictor, in bytes (at most 6).
CONTEXTS = (1, 2, 3, 4)

# Start and end sentinels for each text. These bytes never occur in UTF-8.
_BEFORE, _END = 0xFE, 0xFF
# The pseudocount given to the next lower-order context, and the count at which the gate treats a context as frequent.
_PRIOR, _FAMILIAR = np.float32(1.5), 32
# Log-odds are clipped and, after weighting, quantized in steps of 0.1 to fit in a byte.
_MAX_LOG_ODDS, _TICKS = 12, 10
# Hash width, in bits, of the per-worker cache of quantized log-odds for recent grams.
_GRAM_CACHE_BITS = 20

# Update interval in bytes, and learning rates, for the weights and adaptive map. The map is linear between its knots.
_STEP = 128
_WEIGHT_RATE = np.float32(0.01)
_MAP_RATE = np.float32(0.0005)
_KNOTS = np.array([[1], [3], [_MAX_LOG_ODDS]], np.float32)
# Texts per mini-batch, sized so that a step's arrays fit in the CPU cache.
_TEAM = 32

# L2 regularization strength, shrinking the fitted weights towards a uniform average.
RIDGE = 2.0


def extract_grams(texts: RaggedArray, contexts: Collection[int]) -> RaggedArray:
    """Return one gram per byte of each text, plus one for its end sentinel."""
    n_texts = len(texts.lengths)
    unused_bits = np.uint64(8 * (7 - max(contexts)))
    sentinels = np.array([_END] + 7 * [_BEFORE], np.uint8)
    padded = np.append(
        sentinels[1:],
        np.insert(
            texts.values, np.repeat(texts.bounds[1:], 8), np.tile(sentinels, n_texts)
        ),
    )
    is_valid = np.ones(len(padded) - 7, bool)
    is_valid[
        ((texts.bounds[1:] + 8 * np.arange(n_texts))[:, None] + np.arange(1, 8)).ravel()
    ] = False
    return RaggedArray(
        sliding_uint64(padded)[:-7][is_valid] >> unused_bits << unused_bits,
        texts.bounds + np.arange(n_texts + 1),
    )


def compute_table_cells(grams: np.ndarray, contexts: Collection[int]) -> np.ndarray:
    """Return the count table cells for both nibbles of each gram's latest byte, with shape [predictor, gram, nibble].

    A cell is a bucket key followed by the nibble. The key encodes the full context, so contexts never collide.
    """
    high, low = grams >> 60, grams >> 56 & 15
    cells = np.empty((len(contexts), len(grams), 2), np.int64)
    for predictor, order in enumerate(sorted(contexts)):
        context = (order << 48 | grams >> 56 - 8 * order & (1 << 8 * order) - 1) << 5
        cells[predictor, :, 0] = context << 4 | high
        cells[predictor, :, 1] = (context | 16 | high) << 4 | low
    return cells


@dataclass(eq=False)
class ContextBuckets:
    """Sorted context `keys` and their next-nibble `counts`, with shape [bucket, nibble]."""

    keys: np.ndarray
    counts: np.ndarray

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's bucket index, or `len(self.keys)` if the key is missing."""
        indices = np.searchsorted(self.keys, keys)
        if len(self.keys):
            indices[self.keys.take(indices, mode="clip") != keys] = len(self.keys)
        return indices

    def seen(self, cells: np.ndarray) -> np.ndarray:
        """Return how often each bit of `cells` and its complement followed the context, with shape [2, gram, bit]."""
        paths = (16 + np.arange(16)[:, None]) >> np.arange(3, -1, -1)
        nodes = (
            self.rows(cells >> 4)[..., None] << 5 | paths.take(cells & 15, axis=0)
        ).reshape(-1, 8)
        return np.stack([self._trees.take(nodes), self._trees.take(nodes ^ 1)])

    @cached_property
    def _trees(self) -> np.ndarray:
        """One binary sum tree per bucket, plus a trailing empty one, in heap layout with leaves at nodes 16 to 31."""
        trees = np.zeros((len(self.keys) + 1, 32), np.float32)
        trees[:-1, 16:] = self.counts
        for start in (8, 4, 2):
            trees[:, start : 2 * start] = (
                trees[:, 2 * start : 4 * start : 2]
                + trees[:, 2 * start + 1 : 4 * start : 2]
            )
        return trees.ravel()


@dataclass
class Mixer:
    """A context mixing model: `common` context buckets and initial `weights` with shape [gate, bit, predictor].

    If training saw additional contexts, callers must pass the buckets for the keys returned by `lacking` as `rare_buckets`.
    """

    contexts: Collection[int]
    common: ContextBuckets
    weights: np.ndarray

    @classmethod
    def averaging(cls, contexts: Collection[int], common: ContextBuckets) -> Mixer:
        n_predictors = len(contexts)
        return cls(
            contexts,
            common,
            np.full((2 * n_predictors + 2, 8, n_predictors), 1 / n_predictors),
        )

    def lacking(self, grams: np.ndarray) -> np.ndarray:
        """Return the distinct context keys needed by `grams` that are missing from `common`."""
        keys = _sorted_unique(
            compute_table_cells(_sorted_unique(grams), self.contexts) >> 4
        )
        return keys[self.common.rows(keys) == len(self.common.keys)]

    def predict(
        self,
        grams: np.ndarray,
        rare_buckets: ContextBuckets | None = None,
        own: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-odds with shape [predictor, gram, bit] and each gram's gate, excluding `own` observations of it."""
        log_odds = np.empty((len(self.contexts), len(grams), 8), np.float32)
        gates = not_blank((grams >> 48).astype(np.uint8)).astype(np.int64)
        observed = complement = np.float32(0.5)
        for predictor, cells in enumerate(compute_table_cells(grams, self.contexts)):
            bit_counts = self.common.seen(cells)
            if rare_buckets is not None:
                bit_counts += rare_buckets.seen(cells)
            observed = np.maximum(bit_counts[0] - own, 0) + _PRIOR * observed
            complement = bit_counts[1] + _PRIOR * complement
            total = observed + complement
            gates += 2 * (total[:, 0] >= _FAMILIAR)
            observed = np.maximum(observed / total, 1e-12)
            complement = np.maximum(complement / total, 1e-12)
            np.clip(
                np.log(observed / complement),
                -_MAX_LOG_ODDS,
                _MAX_LOG_ODDS,
                out=log_odds[predictor],
            )
        return log_odds, gates

    def fit(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        rare_buckets: ContextBuckets | None = None,
    ) -> np.ndarray:
        """Fit the initial weights to training grams and their counts, using leave-one-out predictions.

        Returns the normal equations at the optimum with shape [gate, bit, row, column], with the right-hand side in the
        last column. Equations from separate partitions of the training data can be summed and solved together.
        """
        log_odds, gates = self.predict(grams, rare_buckets, own=1)
        equations = np.zeros((*self.weights.shape, len(self.contexts) + 1))
        for gate in np.unique(gates):
            inputs = (
                log_odds[:, gates == gate].transpose(2, 0, 1).astype(float, order="C")
            )
            gram_counts = counts[gates == gate]
            weights = np.zeros_like(self.weights[gate])
            for _ in range(7):
                logits = np.clip(weights[:, None] @ inputs, -30, 30)
                errors = 1 / (1 + np.exp(logits))
                hessian = inputs * (gram_counts * errors * (1 - errors)) @ inputs.mT
                rhs = hessian @ weights[..., None] + inputs @ (gram_counts * errors).mT
                equations[gate] = np.concatenate([hessian, rhs], axis=-1)
                weights = solve_weights(equations[gate], self.weights[gate])
        return equations

    def bits(
        self, grams: RaggedArray, rare_buckets: ContextBuckets | None = None
    ) -> np.ndarray:
        """Return each text's code length in bits, which is independent of the other texts in the batch."""
        n_steps = -(-grams.lengths // _STEP)
        nats = np.zeros(len(n_steps))
        longest_first = np.argsort(-n_steps)
        step_offsets = lengths_to_bounds(n_steps)
        # Pad texts to whole steps. The padding gram has zero log-odds, so it adds no gradient and costs exactly 8 bits.
        pad_lengths = _STEP * n_steps - grams.lengths
        with self._recent.rows_of(
            grams.values, lambda new_grams: self._weighed(new_grams, rare_buckets)
        ) as (table, rows):
            steps = np.insert(
                rows, np.repeat(grams.bounds[1:], pad_lengths), _GramCache.BLANK
            ).reshape(-1, _STEP)
            for text_indices in np.array_split(
                longest_first, len(n_steps) // _TEAM + 1
            ):
                state = _AdaptiveState(len(text_indices), len(self.contexts))
                for step in range(n_steps[text_indices].max(initial=0)):
                    text_indices = text_indices[n_steps[text_indices] > step]
                    nats[text_indices] += state.read(
                        table.take(steps[step_offsets[text_indices] + step], axis=0)
                    )
        return nats / np.log(2) - 8 * pad_lengths

    def _weighed(
        self, grams: np.ndarray, rare_buckets: ContextBuckets | None
    ) -> np.ndarray:
        """Apply each gram's gate weights to its log-odds and quantize, giving shape [gram, predictor * bit]."""
        log_odds, gates = self.predict(grams, rare_buckets)
        scaled = (_TICKS * self.weights.mT).astype(np.float32).take(
            gates, axis=0
        ) * log_odds.transpose(1, 0, 2)
        return np.rint(scaled.clip(-127, 127)).reshape(
            len(grams), 8 * len(self.contexts)
        )

    @cached_property
    def _recent(self) -> _GramCache:
        return _GramCache(8 * len(self.contexts))


def solve_weights(equations: np.ndarray, prior: np.ndarray) -> np.ndarray:
    regularized_hessian = equations[..., :-1] + RIDGE * np.eye(prior.shape[-1])
    return np.linalg.solve(
        regularized_hessian, equations[..., -1:] + RIDGE * prior[..., None]
    )[..., 0]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_starts(sorted_values)]


class _GramCache:
    """A direct-mapped cache holding one row of bytes per gram, computed only on a cache miss.

    The cache slots are followed by a row of zeros, then scratch space for the current batch's misses.
    """

    BLANK = 1 << _GRAM_CACHE_BITS

    def __init__(self, width: int) -> None:
        # A gram's lowest byte is always zero, so 1 safely marks an empty slot.
        self._grams = np.ones(self.BLANK, np.uint64)
        self._table = np.zeros((self.BLANK + self.BLANK // 4, width), np.int8)

    @contextmanager
    def rows_of(
        self, grams: np.ndarray, compute: Callable
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the table and each gram's row index. Misses are cached on exit, so no row is evicted while in use."""
        rows = self._slots(grams)
        misses = np.flatnonzero(self._grams.take(rows) != grams)
        new_grams, inverse = np.unique(grams[misses], return_inverse=True)
        rows[misses] = self.BLANK + 1 + inverse
        if (n_extra_rows := self.BLANK + 1 + len(new_grams) - len(self._table)) > 0:
            self._table = np.pad(self._table, ((0, n_extra_rows), (0, 0)))
        new_rows = self._table[self.BLANK + 1 :][: len(new_grams)]
        for start in range(0, len(new_grams), 4096):
            new_rows[start : start + 4096] = compute(new_grams[start : start + 4096])
        yield self._table, rows
        slots, first_indices = np.unique(self._slots(new_grams), return_index=True)
        self._grams[slots], self._table[slots] = (
            new_grams[first_indices],
            new_rows[first_indices],
        )

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams.byteswap() * GOLDEN_RATIO_64 >> 64 - _GRAM_CACHE_BITS).view(
            np.int64
        )


class _AdaptiveState:
    """Online learning state for a mini-batch of texts, ordered longest first: weight factors and an adaptive map."""

    def __init__(self, count: int, n_predictors: int) -> None:
        # Multiplying by this matrix sums over the predictors for each bit.
        self._per_bit = np.tile(np.eye(8, dtype=np.float32), (n_predictors, 1)) / _TICKS
        self._factors = np.tile(self._per_bit, (count, 1, 1))
        self._slopes = np.tile(
            (_KNOTS.T == _MAX_LOG_ODDS).astype(np.float32), (count, 1, 1)
        )

    def read(self, quantized_log_odds: np.ndarray) -> np.ndarray:
        """Score one step of shape [text, byte, predictor * bit], then update the state. Return each text's loss in nats."""
        n_texts = len(quantized_log_odds)
        inputs = quantized_log_odds.astype(np.float32)
        factors = self._factors[:n_texts]
        slopes = self._slopes[:n_texts]
        clipped_logits = np.maximum(
            np.minimum((inputs @ factors).reshape(n_texts, 1, -1), _KNOTS), -_KNOTS
        )
        inverse_probs = 1 + np.exp(-slopes @ clipped_logits)
        errors = 1 - 1 / inverse_probs

        factors += (inputs.mT @ errors.reshape(n_texts, _STEP, 8)) * (
            self._per_bit * (_WEIGHT_RATE / _TICKS)
        )
        slopes[:] = np.clip(slopes + _MAP_RATE * (errors @ clipped_logits.mT), -2, 2)
        # Take one logarithm per 16 bits. Each inverse probability is at most 1 + exp(32), so the product fits a float64.
        return np.log(
            inverse_probs.reshape(n_texts, 16, -1).prod(axis=1, dtype=float)
        ).sum(axis=1)
