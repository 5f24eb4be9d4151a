"""Bit-by-bit reference implementation of context mixing, using plain dictionaries and floats."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence

KNOTS = (1, 3, 12)


def clamp(value: float, limit: float) -> float:
    return max(-limit, min(limit, value))


def framed(text: bytes) -> bytes:
    return b"\xfe" * 7 + text + b"\xff"


def code_length(
    text: bytes, training_texts: Sequence[bytes], orders: Sequence[int], weights
) -> float:
    """Return the bits needed to encode a text and its end marker, starting from trained `weights[gate, bit, predictor]`."""
    next_byte_counts = defaultdict(Counter)
    for data in map(framed, training_texts):
        for pos, order in (
            (pos, order) for pos in range(7, len(data)) for order in orders
        ):
            next_byte_counts[data[pos - order : pos]][data[pos]] += 1

    data, nats = framed(text), 0.0
    factors, slopes, gradients = (
        defaultdict(lambda: 1.0),
        {1: 0.0, 3: 0.0, 12: 1.0},
        Counter(),
    )
    for pos in range(7, len(data)):
        context_counts = [next_byte_counts[data[pos - order : pos]] for order in orders]
        gate = (data[pos - 1] not in b" \t\n\v\f\r") + 2 * sum(
            counts.total() + 1.5 >= 32 for counts in context_counts
        )
        for bit in range(8):
            smoothed_prob, inputs, bit_prefix = 0.5, [], data[pos] >> 7 - bit
            for counts, weight in zip(context_counts, weights[gate, bit]):
                hits, misses = (
                    sum(
                        n
                        for b, n in counts.items()
                        if b >> 7 - bit == bit_prefix ^ flip
                    )
                    for flip in (0, 1)
                )
                smoothed_prob = (hits + 1.5 * smoothed_prob) / (hits + misses + 1.5)
                log_odds = clamp(
                    math.log(max(smoothed_prob, 1e-12) / max(1 - smoothed_prob, 1e-12)),
                    12,
                )
                inputs.append(round(clamp(10 * weight * log_odds, 127)) / 10)
            mixed_logit = sum(
                factors[bit, predictor] * value
                for predictor, value in enumerate(inputs)
            )
            probability = 1 / (
                1
                + math.exp(
                    -sum(slopes[knot] * clamp(mixed_logit, knot) for knot in KNOTS)
                )
            )
            nats -= math.log(probability)
            gradients.update(
                {
                    (bit, predictor): (1 - probability) * value
                    for predictor, value in enumerate(inputs)
                }
            )
            gradients.update(
                {knot: (1 - probability) * clamp(mixed_logit, knot) for knot in KNOTS}
            )
        if (pos - 6) % 128 == 0:
            factors = {
                key: factor + 0.01 * gradients[key] for key, factor in factors.items()
            }
            slopes = {
                knot: clamp(slope + 0.0005 * gradients[knot], 2)
                for knot, slope in slopes.items()
            }
            gradients.clear()
    return nats / math.log(2)
