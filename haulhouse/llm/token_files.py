"""Read and write a corpus as flat files of token ids that a training job can memory-map.

A folder holds shards in ascending order of `doc_id`. Each shard has three headerless little-endian files:

    <name>.tokens    the token ids, as uint16 if the vocabulary fits and uint32 otherwise
    <name>.offsets   uint64: each document's start offset in that file, in tokens, followed by the total token count
    <name>.docs      int64: each document's id

The Parquet table `manifest` lists the shards, each with its `base`: the token count of all preceding shards. It is
written last and references only the files of successful task attempts, so failed or retried tasks are harmless.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from haulhouse.llm.batches import RaggedArray, slice_by_size, split_batches_by_bytes
from haulhouse.llm.corpus import with_row_key, shuffle_cleanup, share
from haulhouse.llm.stores import resolve_filesystem
from haulhouse.llm.tokenizer import TEXT_BYTES, Encoder
from haulhouse.sources.files import Folder

# The first `n_without_id` documents of a shard have a null id, stored as zero in its `.docs` file.
_SHARD_SCHEMA = "shard long, name string, dtype string, n_docs long, n_without_id long, n_tokens long"
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize all texts into a new `folder` that every executor can access, and return its manifest.

    Each row becomes one document terminated by `end_id`; a null or empty text produces only that token. Null ids sort
    first, and rows with the same id are ordered by a hash of their text. Extra columns are ignored. An empty input
    gives an empty manifest. Raises `FileExistsError` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if "manifest" in target.list():
        raise FileExistsError(f"{folder} already holds token files.")
    encoder = Encoder(tokenizer_path)
    dtype = "<u2" if max(encoder.highest_id(), end_id) < 2**16 else "<u4"
    shared_encoder = share(spark, encoder)
    uri = target.uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches_by_bytes(batches, TEXT_BYTES)
        if (first := next(batches, None)) is not None:
            yield pa.RecordBatch.from_pylist(
                [
                    _write_shard(
                        chain([first], batches),
                        uri,
                        shared_encoder.value,
                        dtype,
                        end_id,
                    )
                ]
            )

    sort_columns = "doc_id", "row_hash"
    sorted_docs = (
        with_row_key(docs)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("doc_id", "text")
    )
    with shuffle_cleanup(spark):
        # Collects at most one row per partition.
        shards = sorted(
            sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA).collect()
        )
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = spark.createDataFrame(
        [(*shard, base) for shard, base in zip(shards, base_offsets)],
        f"{_SHARD_SCHEMA}, base long",
    )
    manifest.coalesce(1).write.parquet(target.path_of("manifest"))
    return spark.read.parquet(target.path_of("manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, global token offset `start`, `n_tokens`, and `ids` as little-endian uint32."""
    source = Folder(spark, folder)
    manifest = spark.read.parquet(source.path_of("manifest"))
    uri = source.uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard)

    partitioned_manifest = manifest.repartitionByRange(
        max(1, manifest.count()), "shard"
    )
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    dtype: str,
    end_id: int,
) -> dict:
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06d}-{uuid4().hex}"
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)
    n_docs = n_without_id = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            token_ids = encoder.encode(batch["text"])
            end_offsets = n_tokens + np.cumsum(token_ids.lengths + 1)
            tokens_file.write(
                np.insert(token_ids.values.astype(dtype), token_ids.bounds[1:], end_id)
            )
            offsets_file.write(end_offsets.astype("<u8"))
            docs_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
            n_without_id += batch["doc_id"].null_count
    return dict(
        shard=shard,
        name=name,
        dtype=dtype,
        n_docs=n_docs,
        n_without_id=n_without_id,
        n_tokens=n_tokens,
    )


def _read_shard(uri: str, shard: dict) -> Iterator[pa.RecordBatch]:
    stem = f"{uri}/{shard['name']}"
    itemsize = np.dtype(shard["dtype"]).itemsize
    with (
        _open_input_file(f"{stem}.tokens") as tokens_file,
        _open_input_file(f"{stem}.offsets") as offsets_file,
        _open_input_file(f"{stem}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")
        if (
            tokens_file.size() != itemsize * shard["n_tokens"]
            or not len(doc_ids) == len(offsets) - 1 == shard["n_docs"]
        ):
            raise OSError(
                f"The files {stem}.* do not have the sizes that the manifest records."
            )
        for rows in slice_by_size(np.diff(offsets), _IDS_PER_READ):
            bounds = offsets[rows.start : rows.stop + 1]
            tokens_file.seek(itemsize * bounds[0])
            values = np.frombuffer(
                tokens_file.read_buffer(itemsize * (bounds[-1] - bounds[0])),
                shard["dtype"],
            )
            token_ids = RaggedArray(values.astype("<u4"), bounds - bounds[0])
            has_null_id = np.arange(rows.start, rows.stop) < shard["n_without_id"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[rows], mask=has_null_id),
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.as_binary().cast(pa.binary()),
                }
            )


def _open_input_file(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for range reads."""
    filesystem, path = resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
