"""Compute exact counts of all frequent word n-grams with a single external sort and no shared vocabulary.

Each word in the corpus starts one *window*: its language followed by the next few words. Once the windows are sorted, an
n-gram's count is the number of consecutive windows that have it as a prefix (Berberich and Bedathur, "Computing n-gram
statistics in MapReduce", 2013).

1. Sample windows at regular intervals to choose splitters that divide the sort order into equally sized ranges. A very
   common word or phrase can therefore span multiple ranges. Splitters affect only partitioning, never the counts.
2. Sort each block of text, aggregate its identical windows, and emit one packed run per range.
3. Merge each range's runs and count their prefixes. Prefix counts at range boundaries are summed afterwards.

A block is split into at most `fan_out` runs, so runs stay long regardless of the number of ranges. Larger range counts
are handled by additional rounds of merging and splitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    WordSpans,
    split_batches_by_bytes,
    find_words,
    lower_ascii,
    dictionary_encode,
    text_bytes,
)
from haulhouse.llm.corpus import with_row_key, stored
from haulhouse.llm.row_streams import map_rows
from haulhouse.llm.sorted_runs import (
    NO_WORD,
    Run,
    split_run,
    merged,
    pack_run,
    count_prefixes,
    unpack_run,
)
from haulhouse.operators.numbering import with_row_numbers
from haulhouse.sources.scratch import release

UNKNOWN_LANGUAGE = "und"

# N-grams never span these punctuation marks or line breaks. Within a phrase, spaces and tabs separate words.
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_PHRASE_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))

# Per-window overhead in bytes, excluding its text.
_WINDOW_BYTES = 32
_SAMPLES_PER_RANGE = 64
# Splitters are truncated to this length to bound the size of the `fan_out` splitters sent to each task.
_SPLITTER_BYTES = 4096
# After the first round, each task processes this many ranges' worth of data.
_RANGES_PER_TASK = 8

# `first` is the first of the ranges that a run still has to be split across.
_RUN_SCHEMA = "first long, n_windows long, n_bytes long, run binary"

Batches = Iterable[pa.RecordBatch]


class SortLimits(NamedTuple):
    """Limits on the bytes of windows a task sorts at once and the number of runs it splits them into.

    Neither affects the counts. With the defaults, one round handles about 15 GB of text and two rounds handle 60 TB.
    """

    range_bytes: int = 32 << 20
    fan_out: int = 4096


def count_ngrams(
    docs: DataFrame, max_words: int, min_count: int, limits: SortLimits = SortLimits()
) -> DataFrame:
    """Return `lang`, `words` and `count` for each n-gram of up to `max_words` words occurring at least `min_count` times.

    ASCII letters are lowercased, and overlapping occurrences are all counted. The empty n-gram holds the total word count
    for its language. A null or missing `lang` defaults to "und". Null or empty texts have no words, duplicate rows are
    counted each time, and empty input returns an empty result.
    """
    if not 0 < max_words < 255 or limits.fan_out < 2:
        raise ValueError(
            "An n-gram has 1 to 254 words, and a block is cut into at least two runs."
        )
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    # The language tag is the first word of each window. This encoding has no spaces and cannot collide with a text word.
    tag = F.concat(F.lit("."), F.hex(F.coalesce(language, F.lit(UNKNOWN_LANGUAGE))))
    texts = with_row_key(docs, tag.alias("tag")).select("tag", "text")
    width = 1 + max_words

    splitters = _compute_splitters(texts, max_words, limits)
    runs = _range_partition_runs(texts, splitters, max_words, limits)

    def count_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: list[Run] = []
        for block in _iter_run_blocks(
            (row for batch in batches for row in batch.to_pylist()),
            width,
            2 * limits.range_bytes,
        ):
            acc = [merged(acc + block)]
        yield from count_prefixes(*acc, min_count)

    # Ranges are similar in size, so assign them round-robin. Hash partitioning on the range id would cause skew.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = runs.withColumn("range", F.col("first").cast("int")).repartitionById(
        n_partitions, "range"
    )
    partial_counts = runs.groupBy("range").applyInArrow(
        count_range, "gram binary, count long"
    )
    totals = (
        partial_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    grams = totals.selectExpr("split(string(gram), ' ') AS parts", "count").selectExpr(
        "string(unhex(substr(parts[0], 2))) AS lang",
        "slice(parts, 2, size(parts) - 2) AS words",
        "count",
    )
    grams = stored(grams, "ngrams")
    release(splitters)
    return grams


def _compute_splitters(
    texts: DataFrame, max_words: int, limits: SortLimits
) -> DataFrame:
    """Return the lower bound (`splitter`) of each `range`, starting from range 1."""
    sample = partial(
        _sample_windows,
        max_words=max_words,
        step=max(1, limits.range_bytes // _SAMPLES_PER_RANGE),
    )
    samples = stored(
        texts.mapInArrow(sample, "splitter binary").withColumn(
            "task", F.spark_partition_id()
        ),
        "samples",
    )
    ranked = with_row_numbers(samples, "rank", ["splitter", "task"]).filter(
        f"rank % {_SAMPLES_PER_RANGE} = 0"
    )
    splitters = stored(
        ranked.selectExpr(f"rank DIV {_SAMPLES_PER_RANGE} AS range", "splitter"),
        "splitters",
    )
    release(samples)
    return splitters


def _range_partition_runs(
    texts: DataFrame, splitters: DataFrame, max_words: int, limits: SortLimits
) -> DataFrame:
    """Range-partition all windows into packed runs, each contained in the range identified by `first`."""
    n_ranges = splitters.count() + 1
    span = next(
        limits.fan_out**depth
        for depth in count()
        if limits.fan_out ** (depth + 1) >= n_ranges
    )
    top_splitters = sorted(
        bytes(row.splitter)
        for row in splitters.filter(F.col("range") % span == 0).collect()
    )

    def build_initial_runs(batches: Batches, span: int) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limits.range_bytes // 8):
            for block in _iter_windows(
                batch, max_words, max(1, limits.range_bytes // _WINDOW_BYTES)
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_partition_block([block], 0, span, top_splitters))
                )

    def repartition_runs(rows: Iterator[dict], span: int) -> Iterator[dict]:
        for first_range, group in groupby(rows, itemgetter("first")):
            group_splitters = next(group)["splitters"]
            for block in _iter_run_blocks(
                (row for row in group if row["run"]), 1 + max_words, limits.range_bytes
            ):
                yield from _partition_block(block, first_range, span, group_splitters)

    runs = texts.mapInArrow(partial(build_initial_runs, span=span), _RUN_SCHEMA)
    while span > 1:
        n_tasks, outer_span, span = (
            -(-span // _RANGES_PER_TASK),
            span,
            span // limits.fan_out,
        )
        inner_splitters = (
            splitters.filter(F.col("range") % span == 0)
            .groupBy(F.expr(f"range - range % {outer_span}").alias("first"))
            .agg(
                F.expr(
                    f"sort_array(collect_list(splitter) FILTER (WHERE range % {outer_span} > 0)) AS splitters"
                )
            )
            .withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1))))
        )
        combined = runs.withColumn(
            "task", F.spark_partition_id() % n_tasks
        ).unionByName(inner_splitters, allowMissingColumns=True)
        splitters_first = combined.repartition("first", "task").sortWithinPartitions(
            "first", F.isnull("splitters")
        )
        runs = map_rows(
            splitters_first,
            partial(repartition_runs, span=span),
            _RUN_SCHEMA,
            size=lambda row: len(row["run"]),
        )
    return runs


def _partition_block(
    block: list[Run], first_range: int, span: int, splitters: list[bytes]
) -> Iterator[dict]:
    for index, run in split_run(merged(block), splitters):
        yield {"first": first_range + index * span} | pack_run(run)


def _iter_run_blocks(
    rows: Iterable[dict], width: int, target_bytes: int
) -> Iterator[list[Run]]:
    """Unpack the runs in `rows` and yield them in blocks of about `target_bytes`."""
    block, block_bytes = [], 0
    for row in rows:
        block.append(unpack_run(row, width))
        block_bytes += row["n_bytes"] + _WINDOW_BYTES * row["n_windows"]
        if block_bytes >= target_bytes:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def _find_word_windows(texts: pa.Array, max_words: int) -> tuple[WordSpans, np.ndarray]:
    """Return the word spans and the length of the window starting at each word."""
    lowered = lower_ascii(text_bytes(texts))
    words = find_words(lowered, _IS_WORD_BYTE.take)
    delimiter_offsets = np.flatnonzero(_IS_PHRASE_DELIMITER.take(lowered.values))
    phrase_bounds = np.sort(
        np.concatenate([words.bounds, np.searchsorted(words.starts, delimiter_offsets)])
    )
    words_remaining = np.repeat(phrase_bounds[1:], np.diff(phrase_bounds)) - np.arange(
        len(words.starts)
    )
    return words, np.minimum(words_remaining, max_words)


def _sample_windows(
    batches: Batches, max_words: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Sample one window per `step` bytes of windows. Start offsets vary by task so small partitions are sampled fairly."""
    next_offset = Random(TaskContext.get().partitionId()).randrange(step)
    for batch in split_batches_by_bytes(batches):
        words, lengths = _find_word_windows(batch["text"], max_words)
        ends = words.ends[np.arange(len(lengths)) + lengths - 1]
        window_bytes = ends - words.starts + _WINDOW_BYTES
        sample_indices = np.searchsorted(
            np.cumsum(window_bytes),
            np.arange(next_offset, window_bytes.sum(), step),
            "right",
        )
        next_offset = (next_offset - window_bytes.sum()) % step
        tags = (
            batch["tag"]
            .take(np.searchsorted(words.bounds, sample_indices, "right") - 1)
            .to_pylist()
        )
        texts = (
            words.data[words.starts[i] : ends[i]].tobytes() for i in sample_indices
        )
        windows = [
            b" ".join([tag.encode(), *text.split()])[:_SPLITTER_BYTES]
            for tag, text in zip(tags, texts)
        ]
        yield pa.record_batch({"splitter": pa.array(windows, pa.binary())})


def _iter_windows(
    batch: pa.RecordBatch, max_words: int, block_size: int
) -> Iterator[Run]:
    """Yield a batch's windows in text order, `block_size` at a time."""
    words, lengths = _find_word_windows(batch["text"], max_words)
    empty, space = pa.array([b"", NO_WORD], pa.large_binary())
    token_arrays = (
        pa.array([empty]),
        batch["tag"].cast(pa.large_binary()),
        words.as_binary(),
    )
    token_ids, vocabulary = dictionary_encode(pa.concat_arrays(token_arrays))
    padding_id, tags, token_ids = np.split(
        token_ids.astype(np.int32), [1, 1 + len(batch)]
    )
    vocabulary = pc.binary_join_element_wise(vocabulary, empty, space)
    tags = np.repeat(tags, np.diff(words.bounds))
    for start in range(0, len(lengths), block_size):
        indices = np.arange(start, min(start + block_size, len(lengths)))
        word_columns = [
            np.where(
                lengths[indices] > i,
                token_ids.take(indices + i, mode="clip"),
                padding_id,
            )
            for i in range(max_words)
        ]
        yield Run(
            vocabulary,
            np.stack([tags[indices], *word_columns]),
            np.ones(len(indices), np.int64),
        )
