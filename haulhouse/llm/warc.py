"""Read and write WARC archives as chunk tables, so that a record never has to fit in memory.

Each record is stored as rows that share a `record_id`, ordered by `chunk_no`. Every row holds the cumulative length and
SHA-1 of the payload (see `warc_format.CHUNK_SCHEMA`). Both reads and writes are streamed, so archives can be filtered,
stored as Parquet and written back using ordinary DataFrame operations:

    write_warc(pages_to_chunks(pages), "/data/crawl")
    list_records(read_warc(spark, "/data/crawl"))
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulhouse.llm.corpus import (
    materialize_lookup,
    limit_arrow_batches,
    shuffle_cleanup,
    stored,
)
from haulhouse.llm.row_streams import map_rows
from haulhouse.llm.stores import resolve_filesystem
from haulhouse.llm.warc_format import (
    CHUNK_SCHEMA,
    MalformedRecordError,
    base32,
    chunk_rows,
    compress_record,
    read_chunks,
)
from haulhouse.operators.skew import splittable
from haulhouse.sources.files import Folder
from haulhouse.sources.scratch import release

CHUNK_BYTES = 1 << 16
# File size recommended by the WARC standard.
FILE_BYTES = 10**9

# The standard profile URI for identical-payload revisits, and the fallback URI for pages without a URL.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DEFAULT_TARGET_URI = "about:blank"
PAGE_FIELD = "Page-ID"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_ID_BYTES = 48

# A resolved revisit inherits the payload fields from its original and drops the revisit fields.
_PAYLOAD_FIELDS = "^(WARC-Type|WARC-Truncated|Content-Type)$"
_REVISIT_FIELDS = "^(WARC-Profile|WARC-Refers-To.*|WARC-Block-Digest|Content-Length)$"
# Target number of revisits per salt bucket when joining them to the same original record.
_REVISITS_PER_SHARE = 256


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per (`page_id`, `url`, `html`) row, using the UTF-8 HTML as the payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is a `response`,
    and the rest are `revisit` records that reference it and have no payload. Null IDs sort last; the URL breaks ties.

    Null HTML is treated as empty, and HTML is never truncated. A null URL becomes "about:blank", and characters that
    are invalid in a header are percent-encoded. Duplicate rows become separate records with distinct IDs. Extra columns
    are ignored, and empty input yields no records. Record IDs are derived from the row and `captured_at` (default: now).
    """
    limit_arrow_batches(pages.sparkSession)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    df = pages.selectExpr(
        "bigint(page_id)",
        "string(url)",
        "binary(coalesce(string(html), '')) AS payload",
    )
    # Compare payloads by SHA-256 because SHA-1 is vulnerable to collision attacks.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    df = df.withColumn(
        "record_id", _record_id(F.lit(date), "page_id", "url", "content")
    )

    page_metadata = df.withColumns(
        {"size": F.length("payload"), "sha1": F.sha1("payload")}
    ).drop("payload")
    page_metadata = stored(
        page_metadata.groupBy(page_metadata.columns).agg(F.count("*").alias("copies")),
        "pages",
    )
    duplicates = stored(
        _find_duplicate_records(page_metadata, min_revisit_bytes), "repeats"
    )
    release(page_metadata)

    # Shuffle only response payloads, and each only once regardless of how often its row is duplicated.
    duplicate_ids = materialize_lookup(
        duplicates.filter("record_id = row_id").select("record_id"),
        "repeated",
        _RECORD_ID_BYTES,
    )
    payloads = df.selectExpr("record_id AS row_id", "payload")
    responses = duplicates.filter("original IS NULL")
    payloads = payloads.join(
        responses.filter("record_id = row_id"), "row_id", "left_semi"
    ).dropDuplicates(["row_id"])
    records = (
        df.join(duplicate_ids, "record_id", "left_anti")
        .unionByName(
            responses.join(splittable(payloads), "row_id"), allowMissingColumns=True
        )
        .unionByName(
            duplicates.filter("original IS NOT NULL"), allowMissingColumns=True
        )
        .select("record_id", "page_id", "url", "payload", "original")
    )
    return _build_chunk_table(records, partial(_page_records, date=date), chunk_bytes)


def write_warc(
    chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write a chunk table, in any row order, to `.warc.gz` files in a folder accessible to all executors.

    Files roll over once they reach `file_bytes`. Returns the `manifest` Parquet table with the `name`, `n_records`
    and `n_bytes` of each file. It lists only files from successful task attempts, so task failures and retries are
    safe. Fails if the folder already has a manifest or if a record has a missing or modified chunk.
    """
    spark = chunks.sparkSession
    target = Folder(spark, folder)
    if "manifest" in target.list():
        raise FileExistsError(f"{folder} already holds an archive.")
    limit_arrow_batches(spark)
    last_chunk_first = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", F.isnull("fields"), "chunk_no"
    )
    write_partition = partial(_write_files, uri=target.uri(), file_bytes=file_bytes)
    files = stored(
        map_rows(
            last_chunk_first,
            write_partition,
            "name string, n_records long, n_bytes long",
        ),
        "archives",
    )
    with shuffle_cleanup(spark):
        files.repartition("name").write.parquet(target.path_of("manifest"))
    release(files)
    return spark.read.parquet(target.path_of("manifest"))


def read_warc(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder written by `write_warc` into a chunk table."""
    source = Folder(spark, folder)
    manifest = spark.read.parquet(source.path_of("manifest"))
    return read_warc_files(
        manifest.select(F.concat(F.lit(f"{source.uri()}/"), "name").alias("path")),
        chunk_bytes,
    )


def read_warc_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archive at each `path`, as listed by Spark's `binaryFile` source, into a chunk table.

    Uses one task per file. A corrupt or truncated file fails the job with its path instead of being partially read.
    """
    paths = files.select("path")
    return _build_chunk_table(
        paths.repartitionByRange(max(1, paths.count()), "path"),
        _file_records,
        chunk_bytes,
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record: `record_id`, `record_type`, `url`, `page_id`, `payload_bytes` and `payload_digest`.

    Revisits report the payload of the original record, and its page ID as `refers_to`. These are null if the original
    is not in the table. `intact` indicates whether the payload matches the SHA-1 declared in the header, if any.
    """
    records = chunks.filter("fields IS NOT NULL").selectExpr(
        "record_id",
        "fields['WARC-Type'] AS record_type",
        "fields['WARC-Target-URI'] AS url",
        f"try_cast(fields['{PAGE_FIELD}'] AS bigint) AS page_id",
        "fields['WARC-Refers-To'] AS original_id",
        "nullif(regexp_extract(upper(fields['WARC-Payload-Digest']), '^SHA1:([A-Z2-7]{32})$'), '') AS announced",
        "struct(payload_bytes, payload_digest, bigint(NULL) AS refers_to) AS payload",
    )
    records = stored(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).groupBy(
        F.col("record_id").alias("original_id")
    )
    originals = originals.agg(
        F.min(F.col("payload").withField("refers_to", F.col("page_id"))).alias(
            "payload"
        )
    )
    revisits = (
        records.filter(is_revisit)
        .drop("payload")
        .join(splittable(originals), "original_id", "left")
    )
    intact_expr = "payload.payload_digest = announced AS intact"
    all_records = records.filter(~is_revisit).unionByName(revisits)
    return all_records.selectExpr(
        "record_id", "record_type", "url", "page_id", "payload.*", intact_expr
    )


def resolve_revisits(chunks: DataFrame) -> DataFrame:
    """Replace each identical-payload revisit in a chunk table with a self-contained record.

    Call this before dropping records, or revisits of a dropped record lose their payload. A resolved revisit keeps
    its own ID, URL, date and HTTP headers, and inherits the chunks and type of its original, regardless of size.
    Revisits whose original is missing or is itself a revisit are unchanged, as are all other records. Extra columns
    are ignored, and empty input yields an empty table. The input is scanned three times, so materialize it first if
    it is read from archives.
    """

    def build_id_lookup(ids: DataFrame, purpose: str) -> DataFrame:
        return materialize_lookup(
            ids.toDF("record_id").distinct(), purpose, F.octet_length("record_id")
        )

    chunks = chunks.select(StructType.fromDDL(CHUNK_SCHEMA).names)
    revisits = chunks.filter("fields['WARC-Type'] = 'revisit'").selectExpr(
        "fields['WARC-Refers-To'] AS record_id",
        "struct(record_id, fields, http_head) AS own",
    )
    revisits = stored(revisits, "revisits")
    same_payload = revisits.filter(
        "endswith(own.fields['WARC-Profile'], '/identical-payload-digest')"
    )
    salt_counts = same_payload.groupBy("record_id").agg(
        F.ceil(F.count("*") / _REVISITS_PER_SHARE).alias("n_shares")
    )
    salt_counts = stored(
        salt_counts.join(revisits.select("own.record_id"), "record_id", "left_anti"),
        "demand",
    )
    originals = chunks.join(
        build_id_lookup(salt_counts.select("record_id"), "revisited"),
        "record_id",
        "left_semi",
    )
    originals = stored(originals.dropDuplicates(["record_id", "chunk_no"]), "originals")

    # The join output is far larger than its input, so fix the partition count to prevent AQE from coalescing by size.
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matched_counts = salt_counts.join(
        originals.filter("fields IS NOT NULL"), "record_id", "left_semi"
    )
    resolvable = same_payload.join(splittable(matched_counts), "record_id")
    salted = resolvable.selectExpr(
        "record_id", "own", "pmod(xxhash64(own.record_id), n_shares) AS share"
    )
    replicated = originals.join(salt_counts, "record_id").withColumn(
        "share", F.expr("explode(sequence(0, n_shares - 1))")
    )
    salted, replicated = (
        df.repartition(num_partitions, "record_id", "share")
        for df in (salted, replicated)
    )
    fields = F.map_concat(
        F.map_filter("fields", lambda name, _: name.rlike(_PAYLOAD_FIELDS)),
        F.map_filter(
            "own.fields",
            lambda name, _: ~name.rlike(f"{_PAYLOAD_FIELDS}|{_REVISIT_FIELDS}"),
        ),
    )
    http_head = F.expr(
        "IF(fields IS NOT NULL AND length(own.http_head) > 0, own.http_head, http_head)"
    )
    resolved = salted.join(replicated, ["record_id", "share"])
    resolved = resolved.withColumns(
        {"record_id": F.col("own.record_id"), "fields": fields, "http_head": http_head}
    )
    unchanged = chunks.join(
        build_id_lookup(resolvable.select("own.record_id"), "resolved"),
        "record_id",
        "left_anti",
    )
    return unchanged.unionByName(resolved.select(chunks.columns))


def _record_id(*values: Column | str) -> Column:
    """Build a deterministic version 8 UUID from a hash of the values."""
    digest = F.sha2(F.to_json(F.struct(*values)), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _find_duplicate_records(
    page_metadata: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return the records for revisits and duplicate rows, each with its source `row_id` and its `original`, if any."""
    candidate = F.struct(
        F.isnull("page_id").alias("nameless"),
        "page_id",
        "url",
        "record_id",
        "size",
        "sha1",
    )
    originals = page_metadata.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = originals.agg(
        F.min(candidate).alias("original"), F.sum("copies").alias("pages")
    ).filter("pages > 1")
    records = (
        page_metadata.withColumnRenamed("record_id", "row_id")
        .join(splittable(originals), "content", "left")
        .filter("copies > 1 OR row_id <> original.record_id")
        # Explode in two stages so that a heavily duplicated row does not end up in a single array or task.
        .withColumn("block", F.expr("explode(sequence(0, copies - 1, 4096))"))
        .repartition("row_id", "block")
        .withColumn(
            "copy", F.expr("explode(sequence(block, least(block + 4096, copies) - 1))")
        )
        .withColumn(
            "record_id",
            F.when(F.col("copy") > 0, _record_id("row_id", "copy")).otherwise(
                F.col("row_id")
            ),
        )
    )
    original_expr = "IF(record_id <> original.record_id, original, NULL) AS original"
    return records.selectExpr("record_id", "row_id", "page_id", "url", original_expr)


def _build_chunk_table(
    df: DataFrame, chunk_fn: Callable[..., Iterator[dict]], chunk_bytes: int
) -> DataFrame:
    if chunk_bytes < 1:
        raise ValueError("A chunk holds at least one byte.")
    return map_rows(
        df,
        partial(chunk_fn, chunk_bytes=chunk_bytes),
        CHUNK_SCHEMA,
        lambda row: len(row["data"]),
    )


def _page_records(pages: Iterator[dict], date: str, chunk_bytes: int) -> Iterator[dict]:
    for page in pages:
        original = page["original"]
        payload = page["payload"] or b""
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": date,
            "WARC-Target-URI": quote(
                page["url"] or DEFAULT_TARGET_URI, safe=punctuation
            ),
            "Content-Type": "application/http;msgtype=response",
        }
        if page["page_id"] is not None:
            fields[PAGE_FIELD] = str(page["page_id"])
        if original:
            fields |= {
                "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": quote(
                    original["url"] or DEFAULT_TARGET_URI, safe=punctuation
                ),
                "WARC-Refers-To-Date": date,
                "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(original['sha1']))}",
            }
        http_head = _HTTP_HEAD % (original["size"] if original else len(payload))
        yield from chunk_rows(
            fields, http_head, io.BytesIO(payload), len(payload), chunk_bytes
        )


def _file_records(files: Iterator[dict], chunk_bytes: int) -> Iterator[dict]:
    for file in files:
        fs, path = resolve_filesystem(file["path"])
        with io.BufferedReader(
            fs.open_input_stream(path, compression=None), 1 << 20
        ) as raw:
            try:
                yield from read_chunks(
                    gzip.open(raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw,
                    chunk_bytes,
                )
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise MalformedRecordError(
                    f"{file['path']} is damaged: {error}"
                ) from error


def _write_files(chunks: Iterator[dict], uri: str, file_bytes: int) -> Iterator[dict]:
    fs, path = resolve_filesystem(uri)
    records = (rows for _, rows in groupby(chunks, itemgetter("record_id")))
    for first_record in records:
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}.warc.gz"
        n_records = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        ) as file:
            for rows in chain([first_record], records):
                last_chunk = next(rows)
                if last_chunk["fields"] is None:
                    raise MalformedRecordError(
                        f"The last chunk of {last_chunk['record_id']} is missing"
                    )
                file.writelines(compress_record(last_chunk, rows))
                n_records, n_bytes = n_records + 1, file.tell()
                if n_bytes >= file_bytes:
                    break
        yield {"name": name, "n_records": n_records, "n_bytes": n_bytes}
