"""Convert documents to sets of word shingles, and find those that share enough to be near-duplicate candidates.

A *credit* is a partial count of a document's shared shingles. An *account* is a hash bucket of document ids, within
which credits are aggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    lengths_to_bounds,
    split_batches_by_bytes,
    find_words,
    lower_ascii,
    dictionary_encode,
    positions_within_rows,
    row_sums,
    run_starts,
    mix64,
    text_bytes,
)
from haulhouse.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    materialize_lookup,
    with_row_key,
    stored,
)

# A task sorts the shingles of this much text at a time, on either side of the shuffle.
_BLOCK_BYTES = 8 << 20
# A shingle's sort key is one integer: the high bits of its hash, then this many bits for its row index in the block.
_ROW_BITS = 13
# There are fewer credits than shingles, so one id bucket covers as much text as four shingle buckets.
_ID_BUCKET_BITS = 2
# Each shuffle round partitions on this many bits of the bucket number, so a block is never split into more than
# 4,096 rows. One round is enough for 32 GB of text, and two for 128 TB.
ROUND_BITS = 12

_CREDITS_SCHEMA = "credited array<long>, credits array<long>"


def shingle_sets(texts: pa.Array, n_words: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `n_words` words, after ASCII lowercasing.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    words = find_words(lower_ascii(text_bytes(texts))).hashes()
    padding = n_words - 1
    padded = np.zeros(len(words.values) + padding * len(texts), np.uint64)
    padded[np.arange(len(words.values)) + padding * words.rows] = words.values
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(n_words):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.lengths - padding, words.lengths > 0)
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    hashes = mix64(
        rolling_hashes[np.repeat(starts, counts) + positions_within_rows(counts)]
    )
    bounds = lengths_to_bounds(counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_first = run_starts(hashes)
    is_first[bounds[:-1][counts > 0]] = True
    return RaggedArray(hashes[is_first], lengths_to_bounds(row_sums(is_first, bounds)))


def shingle_documents(docs: DataFrame, n_words: int, min_percent: int) -> DataFrame:
    """Return `doc_id`, `KEY_COLUMNS` and `n_shingles` for each row, plus `shingles` and their `digest` for candidates.

    A set can reach a similarity of `min_percent` only if that share of its shingles occurs in other documents. A first
    pass counts this over all shingles, in packed form. Truncated hashes and duplicate ids can only raise the count, so
    they cause no false negatives.
    """
    rows = with_row_key(docs)
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(n_bytes // _BLOCK_BYTES, n_partitions).bit_length()
    id_bucket_bits = max(bucket_bits - _ID_BUCKET_BITS, 0)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            for start in range(0, len(block), 1 << _ROW_BITS):
                yield _build_postings(
                    block.slice(start, 1 << _ROW_BITS),
                    n_words,
                    min_percent,
                    bucket_bits,
                )

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _shingle_batch(batch, n_words) for batch in split_batches_by_bytes(batches)
        )

    def compute_credits(bucket: pa.Table) -> pa.Table:
        return _credit_shared_shingles(bucket, min(id_bucket_bits, ROUND_BITS))

    keys_type = "array<long>" if bucket_bits > ROUND_BITS else "array<int>"
    postings_schema = f"bucket int, keys {keys_type}, owners array<long>, repeated {keys_type}, {_CREDITS_SCHEMA}"
    postings = _repartition_in_rounds(
        rows.select("id_key", "text").mapInArrow(emit_postings, postings_schema),
        _split_hash_buckets,
        bucket_bits,
    )
    # The buckets are of equal size, so assign them round-robin. Hash partitioning would skew the load across tasks.
    buckets = postings.repartitionById(n_partitions, "bucket").groupBy("bucket")
    credits = _repartition_in_rounds(
        buckets.applyInArrow(compute_credits, f"account int, {_CREDITS_SCHEMA}"),
        _split_id_buckets,
        id_bucket_bits,
    )
    candidates = materialize_lookup(
        credits.groupBy("account").applyInArrow(
            _find_candidate_ids, "id_key long, suspect boolean"
        ),
        "suspects",
    )
    schema = f"doc_id long, {KEY_SCHEMA}, n_shingles long, digest binary, shingles array<long>"
    return stored(
        rows.join(candidates, "id_key", "left").mapInArrow(shingle_batches, schema),
        "shingles",
    )


def _build_postings(
    block: pa.RecordBatch, n_words: int, min_percent: int, bucket_bits: int
) -> pa.RecordBatch:
    """Build one row per hash bucket: the `keys` that occur once in the block, their `owners`, and the `repeated` keys.

    Documents with a repeated key get their `credits` map-side, so even the most common shingle is shuffled only once
    per block. A negative credit encodes the number of shared shingles that a document requires. Keys are truncated
    unless later rounds need their high bits.
    """
    sets = [
        shingle_sets(batch["text"], n_words)
        for batch in split_batches_by_bytes([block])
    ]
    sizes = np.concatenate([part.lengths for part in sets])
    ids = block["id_key"].to_numpy()
    packed = np.concatenate([part.values >> _ROW_BITS << _ROW_BITS for part in sets])
    packed |= np.repeat(np.arange(len(block), dtype=np.uint64), sizes)
    packed.sort()
    keys = packed >> _ROW_BITS
    rows = packed.view(np.int64) & (1 << _ROW_BITS) - 1
    is_first = run_starts(keys)
    is_unique = is_first & np.roll(is_first, -1)
    buckets = packed >> 64 - min(bucket_bits, ROUND_BITS)
    bounds = np.append(np.flatnonzero(run_starts(buckets)), len(keys))

    def group_by_bucket(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        return RaggedArray(
            values[mask], lengths_to_bounds(row_sums(mask, bounds))
        ).as_lists()

    credits = np.concatenate(
        [
            np.bincount(rows[~is_unique], minlength=len(block)),
            -min_percent * sizes // 100,
        ]
    )
    credit_bounds = np.linspace(0, np.count_nonzero(credits), len(bounds)).astype(
        np.int64
    )
    output_keys = keys.astype(np.int64 if bucket_bits > ROUND_BITS else np.int32)
    return pa.record_batch(
        {
            "bucket": buckets[bounds[:-1]].astype(np.int32),
            "keys": group_by_bucket(output_keys, is_unique),
            "owners": group_by_bucket(ids[rows], is_unique),
            "repeated": group_by_bucket(output_keys, is_first & ~is_unique),
            "credited": RaggedArray(
                np.tile(ids, 2)[credits != 0], credit_bounds
            ).as_lists(),
            "credits": RaggedArray(credits[credits != 0], credit_bounds).as_lists(),
        }
    )


def _repartition_in_rounds(
    rows: DataFrame, split_fn: Callable[[pa.Table, int, int], pa.Table], bits: int
) -> DataFrame:
    """Merge packed rows and split them with `split_fn` until the bucket number in the first column has `bits` bits.

    Each bucket is salted into as many groups as it will have final buckets, so a group holds about one block of data.
    """

    def run_round(rows: DataFrame, known: int) -> DataFrame:
        def split_group(group: pa.Table) -> pa.Table:
            return split_fn(
                group.drop_columns("share"), known, min(known + ROUND_BITS, bits)
            )

        salted = rows.withColumn("share", F.spark_partition_id() % (1 << bits - known))
        return salted.groupBy(rows.columns[0], "share").applyInArrow(
            split_group, rows.schema
        )

    return reduce(run_round, range(ROUND_BITS, bits, ROUND_BITS), rows)


def _split_hash_buckets(postings: pa.Table, known: int, bits: int) -> pa.Table:
    keys, owners, repeated, credited, credits = _flatten_list_columns(postings)
    shift = 64 - _ROW_BITS - bits
    # Credits can go in any bucket, as long as the assignment is deterministic across task retries.
    credit_buckets = postings["bucket"][0].as_py() << bits - known | _assign_id_buckets(
        credited, bits - known
    )
    return _pack_by_bucket(
        "bucket",
        (keys >> shift, {"keys": keys, "owners": owners}),
        (repeated >> shift, {"repeated": repeated}),
        (credit_buckets, {"credited": credited, "credits": credits}),
    )


def _split_id_buckets(account: pa.Table, known: int, bits: int) -> pa.Table:
    return _pack_credits_by_id_bucket(*_flatten_list_columns(account), bits)


def _flatten_list_columns(packed: pa.Table) -> Iterator[np.ndarray]:
    return (pc.list_flatten(column).to_numpy() for column in packed.columns[1:])


def _pack_by_bucket(
    name: str, *column_groups: tuple[np.ndarray, dict[str, np.ndarray]]
) -> pa.Table:
    """Collect values into list columns, one row per bucket. Each column group is a (bucket numbers, columns) pair."""
    buckets = np.unique(
        np.concatenate([assignments for assignments, _ in column_groups])
    )
    columns = {name: buckets.astype(np.int32)}
    for assignments, arrays in column_groups:
        order = np.argsort(assignments, kind="stable")
        bounds = np.append(np.searchsorted(assignments[order], buckets), len(order))
        columns |= {
            column: RaggedArray(values[order], bounds).as_lists()
            for column, values in arrays.items()
        }
    return pa.table(columns)


def _assign_id_buckets(ids: np.ndarray, bits: int) -> np.ndarray:
    return (mix64(ids.view(np.uint64)) % (1 << bits)).view(np.int64)


def _pack_credits_by_id_bucket(
    credited: np.ndarray, credits: np.ndarray, bits: int
) -> pa.Table:
    """Aggregate credits per id and pack them by id bucket."""
    ids, totals, required = _aggregate_credits(credited, credits)
    counts = np.append(totals, -required)
    ids = np.tile(ids, 2)[counts != 0]
    counts = counts[counts != 0]
    return _pack_by_bucket(
        "account", (_assign_id_buckets(ids, bits), {"credited": ids, "credits": counts})
    )


def _credit_shared_shingles(bucket: pa.Table, id_bucket_bits: int) -> pa.Table:
    """Credit each id for its shingles in this bucket that also occur elsewhere, and pack all credits by id bucket."""
    keys, owners, repeated, credited, credits = _flatten_list_columns(bucket)
    packed = np.concatenate([keys, repeated]).astype(np.int64) << 32 | np.arange(
        len(keys) + len(repeated)
    )
    packed.sort()
    is_first = run_starts(packed >> 32)
    shared_indices = packed[~(is_first & np.roll(is_first, -1))] & 0xFFFFFFFF
    matched_ids = owners[shared_indices[shared_indices < len(keys)]]
    return _pack_credits_by_id_bucket(
        np.append(matched_ids, credited),
        np.append(np.ones_like(matched_ids), credits),
        id_bucket_bits,
    )


def _find_candidate_ids(account: pa.Table) -> pa.Table:
    ids, totals, required = _aggregate_credits(*_flatten_list_columns(account))
    candidate_ids = ids[totals >= required]
    return pa.table(
        {"id_key": candidate_ids, "suspect": np.ones(len(candidate_ids), bool)}
    )


def _aggregate_credits(
    credited: np.ndarray, credits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids, each id's total credits, and the minimum that any of its rows requires (0 if absent)."""
    codes, ids = dictionary_encode(credited)
    totals = np.zeros(len(ids), np.int64)
    required = np.zeros(len(ids), np.int64)
    is_threshold = credits < 0
    np.add.at(totals, codes[~is_threshold], credits[~is_threshold])
    required[codes[is_threshold]] = -credits[is_threshold]
    np.minimum.at(required, codes[is_threshold], -credits[is_threshold])
    return ids.to_numpy(), totals, required


def _shingle_batch(batch: pa.RecordBatch, n_words: int) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], n_words)
    digest_halves = [
        row_sums(values, sets.bounds, np.uint64)
        for values in (sets.values, mix64(sets.values + GOLDEN_RATIO_64))
    ]
    digests = RaggedArray(
        np.column_stack(digest_halves).ravel(), 2 * np.arange(len(batch) + 1)
    )
    is_candidate = batch["suspect"].is_valid().to_numpy(zero_copy_only=False) & (
        sets.lengths > 0
    )
    candidate_indices = pa.array(np.arange(len(batch)), mask=~is_candidate)
    shingle_columns = {
        "n_shingles": sets.lengths,
        "digest": digests.as_binary().take(candidate_indices).cast(pa.binary()),
        "shingles": RaggedArray(sets.values.view(np.int64), sets.bounds)
        .as_lists()
        .take(candidate_indices),
    }
    return pa.record_batch(
        {name: batch[name] for name in ("doc_id", *KEY_COLUMNS)} | shingle_columns
    )
