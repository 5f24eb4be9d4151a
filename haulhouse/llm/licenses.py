"""Detect license names and notices using k-gram matching and diagonal voting.

Each document k-gram is joined to its occurrences in the templates and votes for a diagonal: its document position minus
its template offset. An exact copy of a template puts all its votes on one diagonal, and each inserted or deleted word
shifts the rest to an adjacent one. Nearby diagonals are merged into bands, and bands with enough votes are verified.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    RaggedArray,
    alphanumeric,
    split_batches_by_bytes,
    find_words,
    lower_ascii,
    text_bytes,
)
from haulhouse.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, with_row_key, stored
from haulhouse.llm.expressions import word_count
from haulhouse.llm.license_templates import TEMPLATES, Template

GRAM_WORDS = 3
# Maximum gap between consecutive diagonals in the same band.
MAX_SHIFT = 8
# Templates are broadcast, so their size is capped. The cap also lets a hash encode three word ids without collisions.
MAX_TEMPLATE_WORDS = 1_000_000
_HASH_BASE = 1 << 20


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Scan each document for licenses and return its `doc_id`, `n_words` and sorted `matches`.

    Each match is a struct of `start`, `end`, `template`, `label` and `score`. Positions are zero-based word indices, and
    matching ignores ASCII case and punctuation. `template` is an index into `templates`. `score` is the number of words
    matched in order, divided by the template length or the span length, whichever is greater.

    Exact templates require a score of 1; others require `min_score` and their decisive words. Among exact matches with
    the same start, only the longest are kept. An inexact match is dropped if most of it is covered by one with a higher
    score, or with the same score and a lower template index.

    Null or empty texts have no words or matches, and cost is linear in the word count. Rows with null or duplicate ids
    are each scanned, extra columns are ignored, and empty input returns an empty result.
    """
    if not 0 < min_score <= 1:
        raise ValueError("A score is above 0 and at most 1.")
    keyed_docs = with_row_key(docs)
    bands = _group_diagonal_bands(_match_template_grams(keyed_docs, templates))
    threshold = F.when(F.col("exact"), 1.0).otherwise(min_score)
    candidates = bands.filter(
        F.size("votes") * F.col("k") >= threshold * F.col("length")
    )
    candidates = candidates.filter(_has_decisive_words(templates))
    spans = candidates.withColumn(
        "span", _verify_alignment("votes", "k", "length")
    ).filter(F.col("span.score") >= threshold)
    match = F.struct(
        "span.start", "span.end", "template", "label", "span.score", "exact"
    ).alias("match")
    max_span = int(
        np.diff(_split_words(_get_template_texts(templates))[1]).max() / min_score
    )
    best_matches = _suppress_overlapping_matches(
        spans.select(*KEY_COLUMNS, match), max_span
    )
    doc_matches = stored(
        best_matches.groupBy(*KEY_COLUMNS).agg(
            F.sort_array(F.collect_list("match")).alias("matches")
        ),
        "licenses",
    )
    word_counts = keyed_docs.select(
        "doc_id", *KEY_COLUMNS, word_count("text").alias("n_words")
    )
    return word_counts.join(doc_matches, KEY_COLUMNS, "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _get_template_texts(templates: Sequence[Template]) -> pa.Array:
    return pa.array([template.text for template in templates], pa.string())


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = find_words(lower_ascii(text_bytes(texts)), alphanumeric)
    return words.as_binary(), words.bounds


def _encode_words(texts: pa.Array, vocabulary: pa.Array) -> RaggedArray:
    """Encode each word as its one-based index in `vocabulary`, or 0 if it is out of vocabulary."""
    words, bounds = _split_words(texts)
    return RaggedArray(
        pc.index_in(words, value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        + 1,
        bounds,
    )


def _rolling_hashes(words: RaggedArray, k: int) -> RaggedArray:
    """Hash the k-gram starting at each position. It matches a template k-gram's hash only if the words are equal."""
    words_remaining = np.repeat(words.bounds[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = np.ones(len(words_remaining), np.int64)
    for shift in range(k):
        hashes = hashes * _HASH_BASE + np.roll(words.values, -shift) * (
            words_remaining > shift
        )
    return RaggedArray(hashes, words.bounds)


def _build_template_grams(
    spark: SparkSession, templates: Sequence[Template], words: RaggedArray
) -> DataFrame:
    hashes = {k: _rolling_hashes(words, k).values for k in range(1, GRAM_WORDS + 1)}
    grams = []
    for index, (template, start, length) in enumerate(
        zip(templates, words.bounds, words.lengths.tolist())
    ):
        k = min(length, GRAM_WORDS)
        metadata = {
            "template": index,
            "label": template.label,
            "exact": template.exact,
            "length": length,
            "k": k,
        }
        grams += [
            metadata | {"offset": i, "hash": int(hashes[k][start + i])}
            for i in range(length - k + 1)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(grams))


def _match_template_grams(
    keyed_docs: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    texts = _get_template_texts(templates)
    vocabulary = _split_words(texts)[0].unique()
    template_words = _encode_words(texts, vocabulary)
    if (
        not 0 < len(template_words.values) <= MAX_TEMPLATE_WORDS
        or not template_words.lengths.all()
    ):
        raise ValueError(
            f"Each template needs a word, and together they may have 1 to {MAX_TEMPLATE_WORDS:,}."
        )
    gram_sizes = np.unique(np.minimum(template_words.lengths, GRAM_WORDS)).tolist()

    def hash_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = _encode_words(batch["text"], vocabulary)
            for k in gram_sizes:
                yield batch.select(KEY_COLUMNS).append_column(
                    "hashes", _rolling_hashes(words, k).as_lists()
                )

    hashed = keyed_docs.select(*KEY_COLUMNS, "text").mapInArrow(
        hash_grams, f"{KEY_SCHEMA}, hashes array<long>"
    )
    grams = hashed.select(*KEY_COLUMNS, F.posexplode("hashes").alias("place", "hash"))
    return grams.join(
        F.broadcast(
            _build_template_grams(keyed_docs.sparkSession, templates, template_words)
        ),
        "hash",
    )


def _group_diagonal_bands(votes: DataFrame) -> DataFrame:
    """Group `votes` into bands of nearby diagonals. For exact templates, each diagonal is its own band."""
    group_columns = [*KEY_COLUMNS, "template", "label", "exact", "length", "k"]
    diagonal = (F.col("place") - F.col("offset")).alias("diagonal")
    diagonals = votes.groupBy(*group_columns, diagonal).agg(
        F.collect_set(F.struct("place", "offset")).alias("votes")
    )
    window = Window.partitionBy(*KEY_COLUMNS, "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(window)
    banded = diagonals.withColumn(
        "band", F.count_if(F.col("exact") | (shift > MAX_SHIFT)).over(window)
    )
    return banded.groupBy(*group_columns, "band").agg(
        F.flatten(F.collect_list("votes")).alias("votes")
    )


def _has_decisive_words(templates: Sequence[Template]) -> Column:
    """Check whether a band matches every k-gram of its template's decisive phrase on a single diagonal."""

    def build_gram_bounds_sql(template: Template) -> str:
        if not template.decisive:
            return "array(0, -1)"
        prefix, phrase, _ = template.text.partition(template.decisive)
        _, start, end = _split_words(pa.array([prefix, phrase]))[1]
        if end - start < GRAM_WORDS:
            raise ValueError(
                f"{template.decisive!r} is not {GRAM_WORDS} or more words of its template."
            )
        return f"array({start}, {end - GRAM_WORDS})"

    gram_bounds = F.expr(f"array({', '.join(map(build_gram_bounds_sql, templates))})")[
        F.col("template")
    ]
    first, last = gram_bounds[0], gram_bounds[1]

    def starts_phrase(vote: Column) -> Column:
        def is_aligned(other: Column) -> Column:
            shift = other["offset"] - first
            return shift.between(0, last - first) & (
                other["place"] == vote["place"] + shift
            )

        return (vote["offset"] == first) & (
            F.size(F.filter("votes", is_aligned)) > last - first
        )

    return (last < first) | F.exists("votes", starts_phrase)


def _verify_alignment(*columns: str) -> Column:
    span_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
    )

    @F.arrow_udf("start long, end long, score double")
    def verify(votes: pa.Array, gram_sizes: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _aligned_span,
                votes.to_pylist(),
                gram_sizes.to_pylist(),
                lengths.to_pylist(),
            ),
            span_type,
        )

    return verify.asNondeterministic()(*columns)


def _aligned_span(votes: list[dict], k: int, length: int) -> tuple[int, int, float]:
    """Return the start, end and score of the longest vote chain increasing in both document and template position."""
    tail_offsets: list[int] = []
    chains: list[tuple] = []
    for vote in sorted(votes, key=lambda vote: (vote["place"], -vote["offset"])):
        index = bisect_left(tail_offsets, vote["offset"])
        tail_offsets[index : index + 1] = [vote["offset"]]
        chains[index : index + 1] = [(vote, chains[index - 1] if index else None)]
    positions = set()
    offsets = set()
    chain = chains[-1]
    while chain:
        vote, chain = chain
        positions.update(range(vote["place"], vote["place"] + k))
        offsets.update(range(vote["offset"], vote["offset"] + k))
    start, end = min(positions), max(positions) + 1
    return start, end, min(len(positions), len(offsets)) / max(length, end - start)


def _suppress_overlapping_matches(matches: DataFrame, max_span: int) -> DataFrame:
    """Drop each `match` superseded by a better one, comparing only matches that start close enough to overlap."""
    match = F.col("match")

    def supersedes_match(other: Column) -> Column:
        overlap = F.least(other["end"], match["end"]) - F.greatest(
            other["start"], match["start"]
        )
        wins_tiebreak = (other["score"] == match["score"]) & (
            other["template"] < match["template"]
        )
        covers = ((other["score"] > match["score"]) | wins_tiebreak) & (
            2 * overlap > match["end"] - match["start"]
        )
        extends = (other["start"] == match["start"]) & (other["end"] > match["end"])
        return (other["exact"] == match["exact"]) & F.when(
            match["exact"], extends
        ).otherwise(covers)

    overlap_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("match.start")
        .rangeBetween(-max_span, max_span)
    )
    with_neighbours = matches.withColumn(
        "rivals", F.collect_list(match).over(overlap_window)
    )
    return with_neighbours.filter(~F.exists("rivals", supersedes_match)).select(
        *KEY_COLUMNS, match.dropFields("exact").alias("match")
    )
