"""Pages round-trip through WARC files byte for byte, without loading a whole record into memory."""

from __future__ import annotations

import gzip
import io
import re
import tracemalloc
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from haulhouse.llm import queries, warc
from haulhouse.llm.warc import (
    list_records,
    pages_to_chunks,
    read_warc,
    read_warc_files,
    resolve_revisits,
    write_warc,
)
from haulhouse.llm.warc_format import (
    CHUNK_SCHEMA,
    MalformedRecordError,
    chunk_rows,
    compress_record,
    read_chunks,
)
from haulhouse.sources.schema import create_local_df
from haulhouse.sources.scratch import materialize
from tests.compare import to_multiset, collect_sorted

# All pages and URLs are synthetic. Some deliberately mimic WARC headers and delimiters.
LONG_PAYLOAD = "".join(Random(12).choices("<p>é😀 \n", k=150_000))
PAGES = [
    (5, "http://example.com/b", "<p>same</p>"),
    (3, "http://example.com/a", "<p>same</p>"),
    (None, "http://example.com/0", "<p>same</p>"),
    (5, "http://example.com/b", "<p>same</p>"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://example.com/ü x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\x00",
    ),
    (10, "http://example.com/" + "u" * 100_000, LONG_PAYLOAD),
    (11, "http://example.com/again", LONG_PAYLOAD),
    (12, "http://example.com/twice", "<p>twice</p>"),
    (12, "http://example.com/twice", "<p>twice</p>"),
    (12, "http://example.com/twice", "<p>other</p>"),
    (-(2**63), "http://example.com/even", "x" * 2000),
]
CONFLICTING_COLUMNS = [
    "record_id",
    "payload",
    "content",
    "size",
    "copies",
    "original",
    "a.b",
]


def make_pages_table(pages: list[tuple]) -> pa.Table:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    columns = pa.Table.from_pylist(
        [dict(zip(schema.names, page)) for page in pages], schema
    ).columns
    return pa.table(
        dict(zip(schema.names, columns))
        | dict.fromkeys(CONFLICTING_COLUMNS, columns[1])
    )


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def naive_records(pages: list[tuple], min_bytes: int = 0) -> Counter:
    records, first_page_ids = Counter(), {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids and len(payload) >= min_bytes
            else ("response", None)
        )
        records[page_id, len(payload), digest(payload), *type_and_ref, True] += 1
        first_page_ids.setdefault(payload, page_id)
    return records


def parse_warc_records(warc_dir: Path) -> list[tuple[dict, bytes]]:
    """Return each record's header fields and content block, parsed independently of the code under test."""
    records = []
    for file in warc_dir.glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert (
                version == "WARC/1.1"
                and len(fields) == len(lines)
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            records.append((fields, remaining[:size]))
            remaining = remaining[size + 4 :]
    return records


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_duplicate_payloads_become_revisits_of_first_response(spark, tmp_path, pages):
    pq.write_table(make_pages_table(pages), tmp_path / "pages.parquet")
    assert to_multiset(queries.web_archive(spark, str(tmp_path))) == naive_records(
        pages
    )


def test_sample_data_round_trips(spark, data_root):
    pages = [
        tuple(page.values())
        for page in pq.read_table(data_root / "sf0.001/pages.parquet").to_pylist()
    ]
    assert to_multiset(
        queries.web_archive(spark, str(data_root / "sf0.001"))
    ) == naive_records(pages)


def test_files_conform_to_spec_and_can_be_rechunked_and_rewritten(spark, tmp_path):
    first_dir = tmp_path / "first one"
    second_dir = tmp_path / "second"
    pages = spark.createDataFrame(make_pages_table(PAGES))
    chunks = pages_to_chunks(
        pages, datetime(2024, 5, 6, tzinfo=UTC), min_revisit_bytes=1, chunk_bytes=1000
    )
    manifest = write_warc(
        chunks.repartition(5), str(first_dir), file_bytes=2000
    ).collect()
    assert len(manifest) > 1 and all(
        (first_dir / file.name).stat().st_size == file.n_bytes for file in manifest
    )

    records = {
        fields["WARC-Record-ID"]: (fields, block)
        for fields, block in parse_warc_records(first_dir)
    }
    assert len(records) == len(PAGES) == sum(file.n_records for file in manifest)
    payloads = Counter()
    for record_id, (fields, block) in records.items():
        assert re.fullmatch(r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", record_id)
        assert fields["WARC-Date"] == "2024-05-06T00:00:00Z" and block.startswith(
            b"HTTP/1.1 200 OK\r\n"
        )
        payload = records[fields.get("WARC-Refers-To", record_id)][1].partition(
            b"\r\n\r\n"
        )[2]
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        assert fields["WARC-Type"] == "response" or not block.partition(b"\r\n\r\n")[2]
        payloads[fields.get("Page-ID", "None"), payload.decode()] += 1
    assert payloads == Counter((str(page_id), html or "") for page_id, _, html in PAGES)

    rechunked_df = read_warc(spark, str(first_dir), chunk_bytes=777)
    partial_payloads = {}
    for row in rechunked_df.orderBy("record_id", "chunk_no").collect():
        payload = partial_payloads[row.record_id] = (
            partial_payloads.get(row.record_id, b"") + row.data
        )
        assert len(row.data) <= 777 and (row.payload_bytes, row.payload_digest) == (
            len(payload),
            digest(payload),
        )

    write_warc(rechunked_df, str(second_dir))
    assert {
        fields["WARC-Record-ID"]: (fields, block)
        for fields, block in parse_warc_records(second_dir)
    } == records
    (second_dir / "part-of-a-lost-task.warc.gz").write_bytes(
        (first_dir / manifest[0].name).read_bytes()[:-5]
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
    assert to_multiset(
        list_records(read_warc(spark, str(second_dir))).select(*columns)
    ) == naive_records(PAGES, min_bytes=1)
    with pytest.raises(FileExistsError):
        write_warc(rechunked_df, str(second_dir))


def test_resolved_revisits_keep_payloads_when_originals_are_dropped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_REVISITS_PER_SHARE", 4)
    pages = PAGES + [
        (page_id, f"http://example.com/{page_id}", "<p>same</p>")
        for page_id in range(100, 160)
    ]
    chunks = materialize(
        pages_to_chunks(
            spark.createDataFrame(make_pages_table(pages)), chunk_bytes=1000
        ),
        "chunks",
    )
    resolved_df = resolve_revisits(chunks.selectExpr("*", "1 AS own", "2 AS share"))
    resolved_df = materialize(
        resolved_df.selectExpr("*", "spark_partition_id() AS task"), "resolved"
    )
    assert (
        resolved_df.filter("bigint(fields['Page-ID']) >= 100")
        .select("task")
        .distinct()
        .count()
        > 2
    )

    originals = chunks.filter("fields['Page-ID'] IN ('3', '7', '10')").select(
        "record_id"
    )
    write_warc(
        resolved_df.drop("task").join(originals, "record_id", "left_anti"),
        str(tmp_path),
    )
    actual = Counter()
    for fields, block in parse_warc_records(tmp_path):
        payload = block.partition(b"\r\n\r\n")[2]
        assert (
            fields["WARC-Type"] == "response"
            and not {"WARC-Refers-To", "WARC-Profile"} & fields.keys()
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        actual[fields.get("Page-ID", "None"), payload.decode()] += 1
    assert actual == Counter(
        (str(page_id), html or "")
        for page_id, _, html in pages
        if page_id not in (3, 7, 10)
    )


def test_revisits_without_identical_payload_original_are_unchanged(spark):
    def make_record(
        record_id: str,
        record_type: str,
        refers_to: str = "",
        profile: str = warc.IDENTICAL_PAYLOAD_PROFILE,
    ) -> tuple:
        fields = {
            "WARC-Type": record_type,
            "WARC-Refers-To": refers_to,
            "WARC-Profile": profile,
        }
        return record_id, 0, b"", 0, digest(b""), list(fields.items()), b""

    rows = [
        make_record("a", "resource"),
        make_record("b", "revisit", "a"),
        make_record("c", "revisit", "a", "server-not-modified"),
    ]
    rows += [make_record("d", "revisit", "b"), make_record("e", "revisit", "missing")]
    record_types = resolve_revisits(
        create_local_df(spark, rows, CHUNK_SCHEMA)
    ).selectExpr("record_id", "fields['WARC-Type']")
    assert collect_sorted(record_types) == [
        ("a", "resource"),
        ("b", "resource"),
        *((record_id, "revisit") for record_id in "cde"),
    ]
    assert resolve_revisits(create_local_df(spark, [], CHUNK_SCHEMA)).isEmpty()


def test_reads_third_party_archives(spark, tmp_path):
    def make_record(record_no: int, block: bytes, *extra_headers: str) -> bytes:
        header_lines = [
            "WARC/1.0",
            f"warc-record-id:<urn:x:{record_no}>",
            f"CONTENT-LENGTH: {len(block)}",
            *extra_headers,
            "",
            "",
        ]
        return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"

    content_type = "Content-Type: application/http; msgtype=response"
    digest_header = f"WARC-Payload-Digest: sha1:{digest(b'abc')}"
    (tmp_path / "plain.warc").write_bytes(
        make_record(
            1,
            b"software: made up\r\n",
            "WARC-Type: warcinfo",
            "Note: one",
            "\ttwo",
            "Note: three",
        )
        + make_record(
            2,
            b"HTTP/1.0 200 OK\n\nabc",
            "WARC-Type: response",
            content_type,
            digest_header,
        )
    )
    corrupted = make_record(
        3,
        b"HTTP/1.0 200 OK\r\n\r\nabd",
        "WARC-Type: response",
        content_type,
        digest_header,
    )
    orphan = make_record(
        4,
        b"",
        "WARC-Type: revisit",
        "WARC-Refers-To: <urn:x:0>",
        content_type,
        digest_header,
    )
    (tmp_path / "zipped.warc.gz").write_bytes(gzip.compress(corrupted + orphan))
    chunks = read_warc_files(spark.read.format("binaryFile").load(str(tmp_path)))
    assert collect_sorted(
        list_records(chunks), "record_id", "record_type", "payload_bytes", "intact"
    ) == [
        ("<urn:x:1>", "warcinfo", 19, None),
        ("<urn:x:2>", "response", 3, True),
        ("<urn:x:3>", "response", 3, False),
        ("<urn:x:4>", "revisit", None, None),
    ]
    assert (
        chunks.filter("record_id = '<urn:x:1>'").first().fields["Note"]
        == "one two\nthree"
    )
    (tmp_path / "zipped.warc.gz").write_bytes(gzip.compress(corrupted)[:-12])
    with pytest.raises(PythonException, match="zipped.warc.gz is damaged"):
        chunks.collect()


@pytest.mark.parametrize("kept", [[0], [1, 0], [0, 1, 1]])
def test_rejects_record_with_missing_reordered_or_duplicate_chunks(kept):
    *leading_chunks, last_chunk = chunk_rows(
        {"WARC-Record-ID": "<urn:x:1>"}, b"", io.BytesIO(b"abcde"), 5, limit=2
    )
    with pytest.raises(MalformedRecordError, match="missing, repeated or changed"):
        list(compress_record(last_chunk, [leading_chunks[i] for i in kept]))


def test_large_record_round_trips_in_bounded_memory():
    class ZeroStream:
        read = staticmethod(bytes)

    def iter_chunks():
        return chunk_rows(
            {"WARC-Record-ID": "<urn:x:1>"},
            b"",
            ZeroStream(),
            payload_bytes,
            chunk_bytes,
        )

    payload_bytes, chunk_bytes = 64 << 20, 1 << 16
    tracemalloc.start()
    try:
        [last_chunk] = (row for row in iter_chunks() if "fields" in row)
        archive = b"".join(
            compress_record(
                last_chunk, (row for row in iter_chunks() if "fields" not in row)
            )
        )
        [actual] = (
            row
            for row in read_chunks(gzip.open(io.BytesIO(archive)), chunk_bytes)
            if "fields" in row
        )
        assert tracemalloc.get_traced_memory()[1] < 2 << 20
    finally:
        tracemalloc.stop()
    assert (actual["payload_bytes"], actual["payload_digest"]) == (
        payload_bytes,
        digest(bytes(payload_bytes)),
    )
