"""Train a context-mixing language model on a corpus, and score documents with it and with a unigram baseline.

Both models lowercase ASCII letters. The baseline tokenizes on ASCII whitespace and adds one end-of-text token per text.
Its token probabilities use add-one smoothing: (count + 1) / (total tokens + distinct tokens + 1).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    RaggedArray,
    lengths_to_bounds,
    split_batches_by_bytes,
    find_words,
    lower_ascii,
    row_sums,
    run_starts,
    text_bytes,
)
from haulhouse.llm.context_mixing import (
    CONTEXTS,
    ContextBuckets,
    Mixer,
    solve_weights,
    compute_table_cells,
    extract_grams,
)
from haulhouse.llm.corpus import with_row_key, shuffle_cleanup, share, stored
from haulhouse.sources.scratch import release

# Maximum number of buckets to broadcast for the most frequent contexts, at 72 bytes each. The rest are joined.
MAX_COMMON_BUCKETS = 1 << 20
# Words with a relative frequency above 1 / this limit are also broadcast, which caps their number. The rest are joined.
# The threshold scales with length for words longer than `COMMON_WORD_BYTES`, which caps their total size at 32 MB.
MAX_COMMON_WORDS = 1 << 21
COMMON_WORD_BYTES = 16

_TEXT_BYTES = 1 << 20
_COUNTED_BYTES = 16 << 20
_GRAMS_PER_FIT = 50_000
# Texts in a logical partition (`part`) share one copy of each joined bucket. A partition is closed once it reaches this
# many bytes or requires this many buckets, which take 200 bytes each on a worker.
_PART_BYTES, _PART_BUCKETS = 16 << 20, 1 << 18

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModel:
    """A trained bit-level `mixer`, plus the unigram baseline's (`word`, `count`) table and corpus totals.

    `rare_buckets` holds the `key` and `counts` of contexts not stored in the mixer, or is None if there are none.
    """

    mixer: Mixer
    rare_buckets: DataFrame | None
    words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    def common_words(self, limit: int) -> DataFrame:
        """Return fewer than `limit` of the most frequent `words`, totalling under `limit * COMMON_WORD_BYTES` bytes."""
        size_factor = F.greatest(F.length("word") / COMMON_WORD_BYTES, F.lit(1))
        return self.words.filter(F.col("count") > size_factor * (self.n_tokens / limit))


def train_language_model(
    docs: DataFrame,
    contexts: Collection[int] = CONTEXTS,
    max_common_buckets: int = MAX_COMMON_BUCKETS,
) -> LanguageModel:
    """Train on every byte of every row in a single pass over the texts. See `context_mixing` for `contexts`.

    Null texts are treated as empty and still have an end-of-text token. Duplicate rows are counted each time. Empty input
    returns an untrained model: eight bits per byte, and a baseline that gives the unknown token probability 1.
    Every context keeps its own counts: `max_common_buckets` controls where they are stored and does not affect scores.
    """
    if not contexts or not 0 <= min(contexts) <= max(contexts) <= 6:
        raise ValueError("Contexts have 0 to 6 bytes.")
    contexts = tuple(sorted(set(contexts)))

    def count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _COUNTED_BYTES):
            yield from _count_block(block, contexts)

    partial_counts = (
        with_row_key(docs)
        .select("text")
        .mapInArrow(count_batches, "gram long, word binary, count long")
    )
    counts = stored(
        partial_counts.groupBy("gram", "word").agg(F.sum("count").alias("count")),
        "counts",
    )
    grams, words = (
        counts.filter(F.isnotnull(name)).select(name, "count")
        for name in ("gram", "word")
    )
    end_token_count = F.when(F.length("word") == 0, F.col("count"))
    totals = words.agg(F.sum(end_token_count), F.sum("count"), F.count("*")).first()
    with shuffle_cleanup(docs.sparkSession):
        common, rare = _split_buckets(
            _count_buckets(grams, contexts), max_common_buckets
        )
        mixer = _fit_weights(grams, Mixer.averaging(contexts, common), rare)
    return LanguageModel(mixer, rare, words, *(total or 0 for total in totals))


def score_documents(
    docs: DataFrame, model: LanguageModel, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score each document with the mixer and the unigram baseline.

    Returns `doc_id`, the mixer's `score` and `bits_per_byte`, and the baseline's `n_tokens`, `n_known` and `base_score`.
    Scores are log10 probabilities of the whole text including its end-of-text token, which also counts as a byte. Each
    text starts from the trained weights, so its score is independent of other rows.

    Null or empty texts consist of just the end-of-text token, and long texts are not truncated. Rows with null or
    duplicate ids are each scored, extra columns are ignored, and empty input returns an empty result.
    """
    broadcast_model = share(
        docs.sparkSession, (model.mixer, model.common_words(max_common_words).toArrow())
    )

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, 4 * _TEXT_BYTES):
            yield _score_block(block, *broadcast_model.value)

    def assign_partitions(batches: Batches) -> Iterator[pa.RecordBatch]:
        return partition_texts(
            split_batches_by_bytes(batches, _TEXT_BYTES),
            broadcast_model.value[0],
            TaskContext.get().partitionId() << 32,
        )

    def score_partition(part: pa.Table, rare: ContextBuckets) -> pa.Table:
        blocks = split_batches_by_bytes(part.to_batches(), 4 * _TEXT_BYTES)
        return pa.Table.from_batches(
            [_score_block(block, *broadcast_model.value, rare) for block in blocks]
        )

    schema = "doc_id long, n_bytes long, bits double, n_words long, n_common long, common double, rare array<binary>"
    texts = with_row_key(docs).select("doc_id", "text")
    if model.rare_buckets is None:
        scored = texts.mapInArrow(score_batches, schema)
    else:
        texts = stored(
            texts.mapInArrow(
                assign_partitions, "part long, doc_id long, text binary, key long"
            ),
            "parts",
        )
        parts = texts.filter(F.isnull("key")).drop("key")
        required_keys = texts.filter(F.isnotnull("key"))
        scored = _apply_with_rare_buckets(
            parts, required_keys, model.rare_buckets, score_partition, schema
        )
    scored = stored(
        scored.withColumn("row_number", F.monotonically_increasing_id()), "scores"
    )
    release(texts)
    broadcast_model.unpersist()
    rare_word_counts = scored.select(
        "row_number", F.explode("rare").alias("word")
    ).join(model.words, "word")
    log_counts = F.sum(F.log10(F.col("count") + 1))
    rare_totals = rare_word_counts.groupBy("row_number").agg(
        F.count("*").alias("n_rare"), log_counts.alias("rare")
    )
    doc_totals = (
        scored.drop("rare")
        .join(rare_totals, "row_number", "left")
        .fillna(0, ["n_rare", "rare"])
    )
    n_tokens = F.col("n_words") + 1
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return doc_totals.select(
        "doc_id",
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        n_tokens.alias("n_tokens"),
        (F.col("n_common") + F.col("n_rare") + int(model.n_texts > 0)).alias("n_known"),
        (
            F.col("common")
            + F.col("rare")
            + math.log10(model.n_texts + 1)
            - n_tokens * log_total
        ).alias("base_score"),
    )


def _iter_lowercase_texts(block: pa.RecordBatch) -> Iterator[RaggedArray]:
    return (
        lower_ascii(text_bytes(batch["text"]))
        for batch in split_batches_by_bytes([block], _TEXT_BYTES)
    )


def _count_block(
    block: pa.RecordBatch, contexts: Collection[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the block's gram counts, then its word counts. The empty word represents the end-of-text token."""
    partial_counts = [
        np.unique(extract_grams(texts, contexts).values, return_counts=True)
        for texts in _iter_lowercase_texts(block)
    ]
    grams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(grams, kind="stable")
    group_starts = np.flatnonzero(run_starts(grams[order]))
    grams = grams[order[group_starts]].view(np.int64)
    counts = np.add.reduceat(counts[order], group_starts)
    yield pa.record_batch(
        {"gram": grams, "word": pa.nulls(len(grams), pa.binary()), "count": counts}
    )
    end_tokens = pa.repeat(pa.scalar(b"", pa.large_binary()), len(block))
    words = pa.chunked_array(
        [
            end_tokens,
            *(find_words(texts).as_binary() for texts in _iter_lowercase_texts(block)),
        ]
    )
    values, counts = pc.value_counts(words).flatten()
    null_grams = pa.nulls(len(values), pa.int64())
    yield pa.record_batch(
        {"gram": null_grams, "word": values.cast(pa.binary()), "count": counts}
    )


def _count_buckets(grams: DataFrame, contexts: Collection[int]) -> DataFrame:
    """Return one row per observed context with its `key`, `counts` and `level`, a log-scaled total count.

    Most contexts are followed by only one or two nibbles, so counts are stored sparsely, each as count * 16 + nibble.
    """

    def expand_to_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = compute_table_cells(
                batch["gram"].to_numpy().view(np.uint64), contexts
            )
            counts = np.broadcast_to(batch["count"].to_numpy()[:, None], cells.shape)
            yield pa.record_batch({"cell": cells.ravel(), "count": counts.ravel()})

    cell, count = F.col("cell"), F.col("count")
    sums = (
        F.sum(F.when(cell.bitwiseAND(15) == nibble, count)) * 16 + nibble
        for nibble in range(16)
    )
    counts = F.array_compact(F.array(*sums))
    level = F.floor(8 * F.log2(F.sum(count)))
    buckets = grams.mapInArrow(expand_to_cells, "cell long, count long").groupBy(
        F.shiftright(cell, 4).alias("key")
    )
    return stored(buckets.agg(counts.alias("counts"), level.alias("level")), "buckets")


def _split_buckets(
    buckets: DataFrame, max_common: int
) -> tuple[ContextBuckets, DataFrame | None]:
    """Collect the highest frequency levels that fit in `max_common` buckets, and return any others as a DataFrame."""
    level_sizes = dict(buckets.groupBy("level").count().collect())
    for level in sorted(level_sizes, reverse=True):
        max_common -= level_sizes[level]
        if max_common < 0:
            is_common = F.col("level") > level
            return _to_context_buckets(
                buckets.filter(is_common).toArrow()
            ), buckets.filter(~is_common).drop("level")
    common = _to_context_buckets(buckets.toArrow())
    release(buckets)
    return common, None


def _to_context_buckets(rows: pa.Table) -> ContextBuckets:
    rows = rows.select(["key", "counts"]).sort_by("key")
    packed_counts = pc.list_flatten(rows["counts"]).to_numpy()
    counts = np.zeros((len(rows), 16), np.float32)
    counts[pc.list_parent_indices(rows["counts"]).to_numpy(), packed_counts & 15] = (
        packed_counts >> 4
    )
    return ContextBuckets(rows["key"].to_numpy(), counts)


def _apply_with_rare_buckets(
    parts: DataFrame,
    required_keys: DataFrame,
    rare: DataFrame,
    task: Callable[[pa.Table, ContextBuckets], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each `part` with the `rare` buckets listed for it in `required_keys`, and apply `task` to each group."""
    matched_buckets = required_keys.join(rare, "key").select(
        F.col("part").alias("wanted_by"), "key", "counts"
    )
    # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    parts = parts.select(*(F.col(name).alias(name) for name in parts.columns))
    groups = parts.groupBy("part").cogroup(matched_buckets.groupBy("wanted_by"))
    return groups.applyInArrow(
        lambda part, buckets: task(part, _to_context_buckets(buckets)), schema
    )


def _fit_weights(
    grams: DataFrame, mixer: Mixer, rare_buckets: DataFrame | None
) -> Mixer:
    """Fit weights on bounded-size partitions in parallel, and combine the fits weighted by each partition's evidence."""
    broadcast_mixer = share(grams.sparkSession, mixer)

    def fit(part: pa.Table, rare: ContextBuckets | None) -> pa.Table:
        equations = broadcast_mixer.value.fit(
            part["gram"].to_numpy().view(np.uint64), part["count"].to_numpy(), rare
        )
        return pa.table({"cell": np.arange(equations.size), "value": equations.ravel()})

    def fit_common(part: pa.Table) -> pa.Table:
        return fit(part, None)

    def find_missing_keys(part: pa.Table) -> pa.Table:
        keys = broadcast_mixer.value.lacking(part["gram"].to_numpy().view(np.uint64))
        return pa.table({"part": pa.repeat(part["part"][0], len(keys)), "key": keys})

    parts = grams.withColumn(
        "part", F.pmod(F.xxhash64("gram"), F.lit(grams.count() // _GRAMS_PER_FIT + 1))
    )
    schema = "cell long, value double"
    if rare_buckets is None:
        fitted = parts.groupBy("part").applyInArrow(fit_common, schema)
    else:
        required_keys = parts.groupBy("part").applyInArrow(
            find_missing_keys, "part long, key long"
        )
        fitted = _apply_with_rare_buckets(
            parts, required_keys, rare_buckets, fit, schema
        )
    equations = np.zeros((*mixer.weights.shape, len(mixer.contexts) + 1))
    for cell, value in fitted.groupBy("cell").sum("value").collect():
        equations.flat[cell] = value
    broadcast_mixer.unpersist()
    return replace(mixer, weights=solve_weights(equations, mixer.weights).round(5))


def partition_texts(
    blocks: Batches, mixer: Mixer, part: int
) -> Iterator[pa.RecordBatch]:
    """Group blocks into partitions numbered from `part`, yielding each one's texts and distinct keys not in the mixer."""

    def build_batch(ids: pa.Array, texts: pa.Array, keys: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "part": np.full(len(ids), part, np.int64),
                "doc_id": ids,
                "text": texts,
                "key": keys,
            }
        )

    n_bytes, required_keys = 0, np.empty(0, np.int64)
    for block in blocks:
        missing_keys = mixer.lacking(
            extract_grams(lower_ascii(text_bytes(block["text"])), mixer.contexts).values
        )
        new_keys = np.setdiff1d(missing_keys, required_keys, assume_unique=True)
        yield build_batch(
            block["doc_id"],
            block["text"].cast(pa.binary()),
            pa.nulls(len(block), pa.int64()),
        )
        yield build_batch(
            pa.nulls(len(new_keys), pa.int64()),
            pa.nulls(len(new_keys), pa.binary()),
            pa.array(new_keys),
        )
        n_bytes = n_bytes + block.nbytes
        required_keys = np.append(required_keys, new_keys)
        if n_bytes >= _PART_BYTES or len(required_keys) >= _PART_BUCKETS:
            part, n_bytes, required_keys = part + 1, 0, required_keys[:0]


def _score_block(
    block: pa.RecordBatch,
    mixer: Mixer,
    common: pa.Table,
    rare: ContextBuckets | None = None,
) -> pa.RecordBatch:
    """Return each text's code length in bits, the sum of log10(count + 1) over its common words, and its other words."""
    texts = lower_ascii(text_bytes(block["text"]))
    words = find_words(texts)
    tokens = words.as_binary().cast(pa.binary())
    counts = (
        common["count"]
        .take(pc.index_in(tokens, value_set=common["word"]))
        .fill_null(0)
        .to_numpy()
    )
    n_words = np.diff(words.bounds)
    n_common = row_sums(counts > 0, words.bounds)
    rare_bounds = pa.array(lengths_to_bounds(n_words - n_common), pa.int32())
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "bits": np.concatenate(
                [
                    mixer.bits(extract_grams(chunk, mixer.contexts), rare)
                    for chunk in _iter_lowercase_texts(block)
                ]
            ),
            "n_words": n_words,
            "n_common": n_common,
            "common": row_sums(np.log10(counts + 1), words.bounds, float),
            "rare": pa.ListArray.from_arrays(rare_bounds, tokens.filter(counts == 0)),
        }
    )
