"""Exact substring deduplication: remove every long passage that repeats in a corpus, using run-length indexes.

An index of the whole corpus would not fit in one task, so the corpus is partitioned by content (see `segments`). All
occurrences of a window share the same anchor, so indexing a shard of anchors finds their repeats across the corpus.

1. Segments whose anchor occurs only once contain no repeats, so their bytes are never shuffled.
2. Identical segments are marked as repeats in full. One copy is retained as a *representative* with no document key.
   Duplicates are found within each block of text first, then across blocks by a join in which Spark can split hot keys.
3. An anchor with too many distinct segments is broken up by re-splitting those segments at a finer granularity.
4. Each shard is indexed, its matching statistics are streamed, and the long matches are marked.

Hashes are used only for partitioning. Every marked repeat is verified by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    RaggedArray,
    lengths_to_bounds,
    split_batches_by_bytes,
    find_words,
    dictionary_encode,
    row_sums,
    run_starts,
    text_bytes,
)
from haulhouse.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    materialize_lookup,
    with_row_key,
    stored,
)
from haulhouse.llm.run_index import build_index, concat_with_sentinels
from haulhouse.llm.segments import Segments, split_into_segments
from haulhouse.operators.skew import splittable
from haulhouse.sources.scratch import release

# Size of the text blocks within which segments are deduplicated before the shuffle.
_COLLAPSE_BYTES = 4 << 20
# Target shard size in bytes. An anchor is never split across shards.
_SHARD_BYTES = 1 << 17
# Maximum number of blocks that may each shuffle their own copy of a segment to its anchor's shard.
MAX_COPIES = 8

_LOCATION_SCHEMA = f"{KEY_SCHEMA}, start long, end long, anchor long"
# A null key marks a representative, and a null segment marks a span already known to repeat.
_SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, segment binary"

Batches = Iterable[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_per_anchor: int = 4096
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` spans (structs of `start` and `end`), and `kept` bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of `min_bytes` that also occurs at another position,
    in the same document or another. All occurrences are removed, including overlapping ones, and a span may split a
    multibyte character. Spans are maximal and sorted. `max_per_anchor` bounds task memory and does not affect the result.

    Null or empty texts have no bytes, and long texts are scanned in full. Rows with a null or duplicate id are treated
    as ordinary documents, so a duplicated row's entire text is a repeat. Extra columns are ignored, and empty input
    returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte.")
    rows = with_row_key(docs)
    choices = 2 * min_bytes // 3 + 1
    locations = stored(
        rows.mapInArrow(
            partial(_locate_segments, window=min_bytes, choices=choices),
            _LOCATION_SCHEMA,
        ),
        "places",
    )
    repeated_anchors = splittable(
        locations.groupBy("anchor").count().filter("count > 1")
    )
    candidate_spans = stored(
        _collect_spans_by_document(
            locations.join(repeated_anchors, "anchor", "left_semi"),
            "start",
            "end",
            "anchor",
        ),
        "wanted",
    )
    segments = stored(
        rows.join(candidate_spans, KEY_COLUMNS).mapInArrow(
            _fetch_segments, _SEGMENT_SCHEMA
        ),
        "segments",
    )
    release(locations, candidate_spans)

    finalized_segments, intermediates = [], [segments]
    while choices > 1:
        distinct_counts = (
            segments.dropna(subset="segment")
            .groupBy("anchor")
            .agg(F.count_distinct(F.xxhash64("segment")))
        )
        skewed_anchors = stored(
            distinct_counts.toDF("anchor", "count").filter(
                F.col("count") > max_per_anchor
            ),
            "crowded",
        )
        intermediates.append(skewed_anchors)
        if skewed_anchors.isEmpty():
            break
        finalized_segments.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        choices = max(1, choices // 5)
        resplit = partial(_resplit_segments, window=min_bytes, choices=choices)
        segments = stored(
            segments.join(skewed_anchors, "anchor", "left_semi").mapInArrow(
                resplit, _SEGMENT_SCHEMA
            ),
            "segments",
        )
        intermediates.append(segments)
    segments = reduce(DataFrame.unionByName, finalized_segments, segments)
    segments, dedup_intermediates = _without_common_copies(segments)
    intermediates += dedup_intermediates

    shards = (
        segments.filter(F.isnotnull("segment"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeats = shards.mapInArrow(
        partial(_mark_repeats, window=min_bytes), _SEGMENT_SCHEMA
    ).union(segments.filter(F.isnull("segment")))
    spans = stored(_collect_spans_by_document(repeats, "start", "end"), "repeats")
    release(*intermediates)
    output_schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return rows.join(spans, KEY_COLUMNS, "left").mapInArrow(
        _remove_spans, output_schema
    )


def _without_common_copies(segments: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Replace segments that occur more than `MAX_COPIES` times with repeat spans and one representative.

    Also return the materialized intermediates for the caller to release.
    """
    hashed = segments.withColumn("hash", F.xxhash64("anchor", "segment"))
    dedup_keys = ["anchor", "segment"]
    hash_counts = hashed.dropna(subset="segment").groupBy("hash").count()
    hot_hashes = materialize_lookup(
        hash_counts.filter(F.col("count") > MAX_COPIES), "suspects"
    )
    hot_segments, other_segments = (
        hashed.join(hot_hashes, "hash", how).drop("hash")
        for how in ("left_semi", "left_anti")
    )
    segment_counts = stored(hot_segments.groupBy(dedup_keys).count(), "common")
    full_span = {"start": F.lit(0), "end": F.length("segment")}
    representatives = (
        segment_counts.filter("count > 1").select(dedup_keys).withColumns(full_span)
    )
    with_counts = hot_segments.join(segment_counts, dedup_keys).filter(
        "count = 1 OR row_hash IS NOT NULL"
    )
    locations = with_counts.withColumns(
        {name: F.when(F.col("count") == 1, F.col(name)) for name in dedup_keys}
    ).drop("count")
    return other_segments.unionByName(locations).unionByName(
        representatives, allowMissingColumns=True
    ), [segment_counts]


def _collect_spans_by_document(rows: DataFrame, *fields: str) -> DataFrame:
    return rows.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct(*fields)).alias("spans")
    )


def _flatten_spans(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten the batch's `spans` into an array of row indices followed by one array per struct field."""
    counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    fields = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    return [np.repeat(np.arange(len(batch)), counts), *fields]


def _build_location_batch(
    source: pa.RecordBatch, segments: Segments, offsets: np.ndarray | int = 0
) -> pa.RecordBatch:
    location_cols = {
        "start": segments.starts + offsets,
        "end": segments.ends + offsets,
        "anchor": segments.anchors,
    }
    return pa.record_batch(
        {name: source[name].take(segments.rows) for name in KEY_COLUMNS} | location_cols
    )


def _with_segment_bytes(
    locations: pa.RecordBatch, strings: pa.Array, segments: Segments
) -> pa.RecordBatch:
    data, bounds = text_bytes(strings)
    buffer = data.tobytes()
    row_offsets = bounds[segments.rows]
    segment_bytes = [
        buffer[start:end]
        for start, end in zip(
            (row_offsets + segments.starts).tolist(),
            (row_offsets + segments.ends).tolist(),
        )
    ]
    return locations.append_column("segment", pa.array(segment_bytes, pa.binary()))


def _to_repeat_spans(locations: pa.RecordBatch) -> pa.RecordBatch:
    null_cols = {
        "anchor": pa.nulls(len(locations), pa.int64()),
        "segment": pa.nulls(len(locations), pa.binary()),
    }
    return pa.record_batch(
        {name: locations[name] for name in (*KEY_COLUMNS, "start", "end")} | null_cols
    )


def _locate_segments(
    batches: Batches, window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's location, twice if its anchor recurs within the segment."""
    for batch in split_batches_by_bytes(batches):
        segments, anchor_recurs = split_into_segments(
            text_bytes(batch["text"]), window, choices
        )
        locations = _build_location_batch(batch, segments)
        yield from (locations, locations.filter(anchor_recurs))


def _fetch_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _COLLAPSE_BYTES):
        segments = Segments(*_flatten_spans(batch))
        yield from _deduplicate_segments(
            _with_segment_bytes(
                _build_location_batch(batch, segments), batch["text"], segments
            )
        )


def _resplit_segments(
    batches: Batches, window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, column="segment"):
        segments, _ = split_into_segments(text_bytes(batch["segment"]), window, choices)
        locations = _build_location_batch(
            batch, segments, batch["start"].to_numpy()[segments.rows]
        )
        yield from _deduplicate_segments(
            _with_segment_bytes(locations, batch["segment"], segments)
        )


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the locations of duplicated segments, and the distinct segments in order of first occurrence."""
    codes = dictionary_encode(segments["segment"])[0]
    is_duplicated = np.bincount(codes)[codes] > 1
    first_indices = np.flatnonzero(run_starts(np.maximum.accumulate(codes)))
    key_indices = pa.array(first_indices, mask=is_duplicated[first_indices])
    distinct = {
        name: segments[name].take(key_indices if name in KEY_COLUMNS else first_indices)
        for name in segments.column_names
    }
    return _to_repeat_spans(
        segments.filter(pc.and_(is_duplicated, segments["row_hash"].is_valid()))
    ), pa.record_batch(distinct)


def _mark_repeats(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield repeat spans from segments sorted by anchor. Buffer the last anchor, which may continue in the next batch."""
    pending = None
    for batch in split_batches_by_bytes(batches, _SHARD_BYTES, "segment"):
        batch = pa.record_batch(batch.columns, batch.column_names)
        repeats, distinct = _deduplicate_segments(
            batch if pending is None else pa.concat_batches([pending, batch])
        )
        anchors = distinct["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        pending = distinct[last_anchor_start:]
        yield repeats
        yield from _find_long_matches(distinct[:last_anchor_start], window)
    if pending is not None:
        yield from _find_long_matches(pending, window)


def _find_long_matches(shard: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Index the shard and yield a span for each run of repeated windows, skipping anchors with only representatives."""
    anchor_ids = np.cumsum(run_starts(shard["anchor"].to_numpy()))
    has_row_key = shard["row_hash"].is_valid().to_numpy(zero_copy_only=False)
    shard = shard.filter(np.bincount(anchor_ids, has_row_key)[anchor_ids] > 0)
    if len(shard):
        text = concat_with_sentinels(text_bytes(shard["segment"]))
        match_lengths = RaggedArray(
            build_index(text.values).matching_statistics(), text.bounds
        )
        runs = find_words(match_lengths, lambda length: length >= window)
        rows = RaggedArray(runs.starts, runs.bounds).rows
        offsets = shard["start"].to_numpy()[rows] - text.bounds[rows]
        matches = Segments(
            rows, runs.starts, runs.ends + window - 1, np.zeros_like(rows)
        )
        yield _to_repeat_spans(
            _build_location_batch(shard, matches, offsets).drop_null()
        )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        texts = text_bytes(batch["text"])
        rows, starts, ends = _flatten_spans(batch)
        coverage_deltas = np.zeros(len(texts.values) + 1, np.int32)
        np.add.at(coverage_deltas, texts.bounds[rows] + starts, 1)
        np.add.at(coverage_deltas, texts.bounds[rows] + ends, -1)
        is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
        runs = find_words(RaggedArray(is_removed, texts.bounds), np.asarray)
        row_offsets = np.repeat(texts.bounds[:-1], np.diff(runs.bounds))
        spans = pa.record_batch(
            {"start": runs.starts - row_offsets, "end": runs.ends - row_offsets}
        ).to_struct_array()
        retained_bytes = RaggedArray(
            texts.values[~is_removed],
            lengths_to_bounds(
                texts.lengths - row_sums(runs.ends - runs.starts, runs.bounds)
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "removed": pa.ListArray.from_arrays(
                    pa.array(runs.bounds, pa.int32()), spans
                ),
                "kept": retained_bytes.as_binary().cast(pa.binary()),
            }
        )
