"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

A phrase is evaluated using the counts of its prefixes, suffixes and one-word extensions, without any key lookups.
As in Heafield et al., "Scalable modified Kneser-Ney language model estimation" (2013), the counts are stored
as sorted streams, one per n-gram length, and the streams are merge-joined in lockstep:

- In *suffix order* (last word first), a phrase is read while the shorter streams are positioned at its suffixes. Its
  left extensions follow it.
- In *prefix order* they are positioned at its prefixes, and its right extensions follow it.

Every subphrase of a frequent phrase is also frequent, so a shorter stream always has the entry a longer one needs.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulhouse.llm.corpus import stored
from haulhouse.llm.ngram_counts import SortLimits, count_ngrams
from haulhouse.llm.row_streams import map_rows
from haulhouse.operators.numbering import with_row_numbers
from haulhouse.operators.skew import splittable
from haulhouse.sources.schema import create_local_df
from haulhouse.sources.scratch import release

# `slice` is the partition id. `parts` holds the counts at the heads of the shorter streams, starting with the 0-gram.
# An entry is `open` if it was still the head of its stream at the end of its partition. A row with null `words` is a
# placeholder for an entry from an earlier partition.
_JOINED_SCHEMA = (
    "slice int, n_words int, parts array<long>, extension long, open boolean"
)


def mine_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    limits: SortLimits = SortLimits(),
) -> DataFrame:
    """Return each language's phrases of 2 to `max_words` words seen at least `min_count` times, with a 1-based `rank`.

    Tokenization and segmentation follow `count_ngrams`. For a phrase occurring `count` times among the `total_words` of
    its `lang`, every two-way split is scored as 1000 * count * total_words / (left_count * right_count), using exact
    floor division. The phrase's `score` is the minimum, and `cut` is the number of words before that split, with ties
    going to the earliest. A phrase is dropped if a longer candidate contains it and has at least `absorbed_percent`
    percent of its count.

    Phrases are ranked by score, then count, both descending, then by `phrase` in byte order. A null `lang` becomes "und",
    null or empty texts have no words, and long texts are never truncated. Rows are not deduplicated, ids and extra
    columns are ignored, and empty input gives an empty result.
    """
    ngrams = count_ngrams(docs, max_words, min_count, limits)
    by_suffix, suffix_stream = _merge_join_ngrams(
        ngrams, F.reverse("words"), "endings", "left_extension"
    )
    by_prefix, prefix_stream = _merge_join_ngrams(
        by_suffix, F.col("words"), "beginnings", "right_extension"
    )
    # Counts never increase as a phrase grows, so checking one-word extensions covers all longer phrases.
    max_extension_count = F.greatest("left_extension", "right_extension")
    is_subsumed = (max_extension_count > 0) & (
        100 * max_extension_count >= absorbed_percent * F.col("count")
    )
    phrases = stored(
        score_weakest_splits(by_prefix.filter((F.size("words") > 1) & ~is_subsumed)),
        "phrases",
    )
    ranked = _rank_phrases(phrases)
    release(ngrams, suffix_stream, prefix_stream, phrases)
    return ranked


def score_weakest_splits(phrases: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split.

    `beginnings` and `endings` must hold the counts of the prefixes and suffixes of `words`, indexed by length from 0.
    """

    def multiply_as_decimal(a: Column, b: Column) -> Column:
        return a.cast("decimal(20,0)") * b.cast("decimal(17,0)")

    def score_split(k: Column) -> Column:
        left = F.col("beginnings")[k]
        right = F.col("endings")[F.size("words") - k]
        score = F.call_function(
            "div",
            multiply_as_decimal(1000 * F.col("count"), total_words),
            multiply_as_decimal(left, right),
        )
        return F.struct(
            score.alias("score"),
            k.alias("cut"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    total_words = F.col("beginnings")[0]
    weakest_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("words") - 1), score_split)
    )
    phrase = F.array_join("words", " ").alias("phrase")
    return phrases.select(
        "lang",
        phrase,
        "count",
        total_words.alias("total_words"),
        F.inline(F.array(weakest_split)),
    )


def _merge_join_ngrams(
    ngrams: DataFrame, sort_key: Column, parts_col: str, extension_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add each n-gram's prefix or suffix counts as `parts_col`, and its highest extension count (or 0) as `extension_col`.

    `sort_key` selects prefix or suffix order. The streams are range-partitioned evenly, so the phrases sharing one
    frequent word may span many tasks. Also returns the materialized streams that the result reads from.
    """
    sorted_df = ngrams.repartitionByRange("lang", sort_key).sortWithinPartitions(
        "lang", sort_key
    )
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in ngrams.dtypes), _JOINED_SCHEMA]
    )
    merged_df = stored(
        map_rows(
            sorted_df,
            _merge_slice_streams,
            schema,
            lambda row: sum(map(len, row.get("words", ()))),
        ),
        parts_col,
    )
    # Safe to collect: at most two small rows per stream per partition.
    boundary_rows = (
        merged_df.filter("open OR words IS NULL")
        .select("slice", "n_words", "count", "extension", "open")
        .collect()
    )
    carry_df = create_local_df(
        ngrams.sparkSession,
        _compute_slice_carries(boundary_rows),
        "slice int, before array<long>, after array<long>",
    )
    joined_df = merged_df.filter("words IS NOT NULL").join(
        F.broadcast(carry_df), "slice"
    )
    return (
        joined_df.select(
            *ngrams.columns,
            F.transform(
                "parts",
                lambda part_count, i: F.coalesce(part_count, F.get("before", i)),
            ).alias(parts_col),
            F.when(F.col("open"), F.get("after", "n_words"))
            .otherwise(F.col("extension"))
            .alias(extension_col),
        ),
        merged_df,
    )


def _merge_slice_streams(entries: Iterator[dict]) -> Iterator[dict]:
    """Merge-join the interleaved streams of one partition. `heads[n]` is the current entry of the n-word stream."""
    heads: list[dict] = []
    defaults = {"slice": TaskContext.get().partitionId(), "extension": 0, "open": False}
    for entry in entries:
        n_words = len(entry["words"])
        yield from heads[n_words:]
        heads = heads[:n_words] + [
            defaults | {"n_words": n, "count": None} for n in range(len(heads), n_words)
        ]
        if heads:
            heads[-1]["extension"] = max(heads[-1]["extension"], entry["count"])
        heads.append(
            entry
            | defaults
            | {"n_words": n_words, "parts": [head["count"] for head in heads]}
        )
    yield from (head | {"open": True} for head in heads)


def _compute_slice_carries(
    boundary_rows: list[Row],
) -> list[tuple[int, list[int], list[int]]]:
    """Return each partition's carried-in stream head counts and the final extension counts of its open entries."""
    heads: dict[int, dict] = {}
    carried_counts: dict[int, list[int]] = {}
    open_heads: dict[int, list[dict]] = {}
    for row in sorted(
        boundary_rows,
        key=lambda row: (row.slice, row["count"] is not None, row.n_words),
    ):
        if row["count"] is None:
            head = heads[row.n_words]
            head["extension"] = max(head["extension"], row.extension)
            carried_counts.setdefault(row.slice, []).append(head["count"])
        else:
            head = heads[row.n_words] = row.asDict()
        if row.open:
            open_heads.setdefault(row.slice, []).append(head)
    return [
        (
            partition_id,
            carried_counts.get(partition_id, []),
            [head["extension"] for head in entries],
        )
        for partition_id, entries in open_heads.items()
    ]


def _rank_phrases(phrases: DataFrame) -> DataFrame:
    """Rank phrases per language using one distributed sort, so the largest language is not ranked in a single task."""
    with_sort_keys = phrases.withColumns(
        {"lower_score": -F.col("score"), "lower_count": -F.col("count")}
    )
    numbered = with_row_numbers(
        with_sort_keys, "number", ["lang", "lower_score", "lower_count", "phrase"]
    )
    lang_offsets = splittable(
        numbered.groupBy("lang").agg(F.min("number").alias("first"))
    )
    return numbered.join(lang_offsets, "lang").selectExpr(
        "lang", "number - first + 1 AS rank", *phrases.columns[1:]
    )
