"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

Winnowing (Schleimer et al., 2003) keeps the least k-gram hash of every window of words. Equal windows keep the same
hash, so joining the fingerprints of documents and benchmark misses no shared window, yet moves only about a quarter of
the hashes. Each hit is then extended to the windows that chose it, and those are compared word for word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.corpus import (
    KEY_COLUMNS,
    materialize_lookup,
    with_row_key,
    stored,
    anti_join_by_key,
)
from haulhouse.llm.expressions import (
    bind,
    indices,
    lower_words,
    sliding_reduce,
    word_count,
)
from haulhouse.sources.scratch import release


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark windows cover any of its words, and at least `min_percent` of them.

    A window is `window_words` consecutive words of an item, or all of a shorter item. `gram_words` changes only the
    cost: shorter grams give fewer fingerprints, but more hits by chance.
    """

    window_words: int = 13
    min_percent: int = 5
    gram_words: int = 7


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """For each row: `doc_id`, `n_words`, `n_hit` of them in windows of the items `item_ids`, and `contaminated`.

    `benchmark` has `item_id` and `text`. Words are compared without regard to ASCII case and punctuation. `item_ids`
    are distinct strings in sorted order; an item with a null id hits words but is not listed. A null or empty text has
    no words, on either side. Rows with a null or repeated id are each judged by their own text, further columns are
    ignored, no documents give an empty result, and an empty benchmark contaminates nothing.
    """
    sizes = with_row_key(docs).select(
        "doc_id", *KEY_COLUMNS, word_count("text").alias("n_words")
    )
    return sizes.join(
        _find_overlaps(docs, benchmark, rule), KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """The rows that `find_contamination` does not call contaminated, unchanged."""
    return anti_join_by_key(
        docs, _find_overlaps(docs, benchmark, rule).filter("contaminated")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """`n_hit`, `item_ids` and `contaminated` for the `KEY` of each document that holds a window."""
    windows = stored(_build_benchmark_windows(benchmark, rule), "windows")
    lengths = sorted(
        row.length for row in windows.select("length").distinct().collect()
    ) or [rule.window_words]
    own = _fingerprints(F.split("phrase", " "), lengths, rule)
    wanted = windows.select(F.col("length").alias("whole"), F.inline(own)).filter(
        "length = whole"
    )
    wanted = stored(wanted.select("fingerprint").distinct(), "fingerprints")

    rows = with_row_key(docs)
    fingerprints = rows.select(
        *KEY_COLUMNS, F.inline(_fingerprints(lower_words("text"), lengths, rule))
    )
    hits = fingerprints.join(wanted, "fingerprint", "left_semi").groupBy(*KEY_COLUMNS)
    hits = hits.agg(F.collect_set(F.struct("length", "first", "last")).alias("hits"))
    hits = materialize_lookup(
        hits, "hits", array_bytes=48 * F.size("hits").cast("long")
    )

    extended = rows.join(hits, KEY_COLUMNS).select(
        *KEY_COLUMNS, F.inline(bind(lower_words("text"), _extend_hits))
    )
    found = (
        extended.join(windows.select("phrase", "item_ids"), "phrase")
        .groupBy(*KEY_COLUMNS, "n_words")
        .agg(
            _count_covered_positions(F.collect_set(F.struct("start", "end"))).alias(
                "n_hit"
            ),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    contaminated = 100 * F.col("n_hit").cast("long") >= rule.min_percent * F.col(
        "n_words"
    ).cast("long")
    overlaps = stored(
        found.select(
            *KEY_COLUMNS, "n_hit", "item_ids", contaminated.alias("contaminated")
        ),
        "overlaps",
    )
    release(windows, wanted)
    return overlaps


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    def windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(rule.window_words))
        starts = indices(F.when(length > 0, F.size(words) - length + 1))
        return F.transform(
            starts,
            lambda start: F.struct(
                _phrase(words, start, length), length.alias("length")
            ),
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.inline(bind(lower_words(text), windows))
    )
    return items.groupBy("phrase", "length").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _phrase(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ").alias("phrase")


def _fingerprints(
    words: Column, lengths: Sequence[int], rule: ContaminationRule
) -> Column:
    """Structs of a `fingerprint`, and the `first` and `last` start of the windows of `length` words that chose it."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return bind(
        hashes,
        lambda bound: F.concat(
            *(_winnow(bound, n, min(n, rule.gram_words)) for n in lengths)
        ),
    )


def _winnow(hashes: Column, length: int, k: int) -> Column:
    def runs(least: Column) -> Column:
        def run(first: Column, following: Column) -> Column:
            last = F.coalesce(following, F.size(least)) - 1
            fields = {
                "fingerprint": least[first],
                "length": F.lit(length),
                "first": first,
                "last": last,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        changes = F.filter(
            indices(F.size(least)),
            lambda start: ~least[start].eqNullSafe(F.get(least, start - 1)),
        )
        return bind(
            changes,
            lambda firsts: F.transform(
                firsts, lambda first, i: run(first, F.get(firsts, i + 1))
            ),
        )

    return bind(
        sliding_reduce(sliding_reduce(hashes, k, F.xxhash64), length - k + 1, F.least),
        runs,
    )


def _extend_hits(words: Column) -> Column:
    def window(start: Column, length: Column) -> Column:
        place = (
            start.alias("start"),
            (start + length).alias("end"),
            F.size(words).alias("n_words"),
        )
        return F.struct(_phrase(words, start, length), *place)

    def windows(hit: Column) -> Column:
        return F.transform(
            F.sequence(hit["first"], hit["last"]),
            lambda start: window(start, hit["length"]),
        )

    return F.flatten(F.transform("hits", windows))


def _count_covered_positions(spans: Column) -> Column:
    """The number of positions in the union of (`start`, `end`) spans."""

    def add(so_far: Column, span: Column) -> Column:
        reach = F.greatest(so_far["reach"], span["end"])
        gained = reach - F.greatest(so_far["reach"], span["start"])
        return F.struct((so_far["count"] + gained).alias("count"), reach.alias("reach"))

    return F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).alias("count"), F.lit(0).alias("reach")),
        add,
    )["count"]
