"""Column expressions for strings and arrays, using only built-in Spark functions. Positions are zero-based."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII letters and digits, plus all non-ASCII characters.
_WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of integers with 0 as the identity, in O(n log n) by doubling the offset."""

    def scan_step(totals: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - offset), F.lit(0))
            ),
        )

    return bind(
        values,
        lambda array: F.aggregate(
            indices(F.length(F.bin(F.size(array)))), array, scan_step
        ),
    )


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` values by combining two possibly overlapping halves in log(width) passes."""

    def merge_windows(partials: Column, step: int) -> Column:
        count = F.greatest(F.size(partials) - step, F.lit(0))
        return F.zip_with(
            F.slice(partials, 1, count),
            F.slice(partials, step + 1, count),
            lambda a, b: combine(a, b),
        )

    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = bind(values, partial(merge_windows, step=step))
        current_width = current_width + step
    return values


def sorted_array_contains(values: Column, target: Column) -> Column:
    """Check whether an ascending array contains `target`, using binary search."""

    def binary_search(value: Column) -> Column:
        def advance(index: Column, power: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), power)
            return F.when(F.get(values, next_index) <= value, next_index).otherwise(
                index
            )

        powers = F.reverse(indices(F.length(F.bin(F.size(values)))))
        return F.get(values, F.aggregate(powers, F.lit(0), advance)).eqNullSafe(value)

    return bind(target, binary_search)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a function that slices `text` by start and end, in time proportional to the slice length.

    `substring` scans from the start of the string, which is quadratic when taking many slices of a long text.
    """

    def make_slicer(encoded: Column) -> Callable[[Column, Column], Column]:
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
        bom = F.lit(b"\x00\x00\xfe\xff")
        return lambda start, end: F.decode(
            F.concat(bom, encoded.substr(4 * start + 1, 4 * (end - start))), "UTF-32"
        )

    return bind(F.encode(text, "UTF-32"), lambda encoded: body(make_slicer(encoded)))


def lower_words(text: Column | str) -> Column:
    """Tokenize `text` into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(_WORD_PATTERN), 0
    )


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, as tokenized by `lower_words`."""
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")
