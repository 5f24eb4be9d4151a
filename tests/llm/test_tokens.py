"""Token counts and token files match the tokenizer library's output for unchunked texts."""

from __future__ import annotations

import json
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulhouse.llm import queries, tokenizer
from haulhouse.llm.token_counts import count_tokens
from haulhouse.llm.token_files import read_token_files, write_token_files
from haulhouse.llm.tokenizer import Encoder
from tests.compare import to_multiset, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)

library = cache(Tokenizer.from_file)
encoder = cache(Encoder)
ROWS = with_edge_case_rows(
    generate_text(Random(size), size) for size in (30, 5, 400, 30_000)
)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u180e\u0301aZ9é…Σ'.😀",
    "  ",
    "'s",
    "<|endoftext|>",
    "<|",
]


def encode_unchunked(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.COUNTING_TOKENIZER, queries.EXPORT_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
    )
)
def test_chunking_preserves_token_ids(tokenizer_path, name, texts):
    path = tokenizer_path(name)
    ids, offsets = encoder(path).encode(pa.array(texts))
    assert encoder(path).cuts_texts
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_unchunked(path, text) for text in texts
    ]


def test_full_cache_does_not_affect_counts(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 2000)
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    small_cache_encoder = Encoder(path)
    texts = [generate_text(Random(seed), 30) for seed in range(6)]
    assert [small_cache_encoder.count(pa.array([text]))[0] for text in texts] == [
        len(encode_unchunked(path, text)) for text in texts
    ]


def test_chunking_is_skipped_for_incompatible_tokenizer(tokenizer_path, tmp_path):
    config = json.loads(Path(tokenizer_path(queries.COUNTING_TOKENIZER)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    path.write_text(json.dumps(config))
    assert list(Encoder(str(path)).count(pa.array(texts))) == [
        len(encode_unchunked(str(path), text)) for text in texts
    ]


def test_counts(spark, tokenizer_path, tmp_path):
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    rows = [*ROWS, (1, " a" * 1024), (2, " a" * 1025)]
    sizes = [
        (doc_id, len((text or "").encode()), len(encode_unchunked(path, text)))
        for doc_id, text in rows
    ]
    assert to_multiset(
        queries.token_counts(spark, write_corpus(tmp_path, rows))
    ) == Counter((*s, s[2] > 1024) for s in sizes)


def test_counts_with_sentencepiece_in_small_batches(spark, tokenizer_path):
    path = tokenizer_path("piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    counts_df = count_tokens(make_corpus_df(spark, ROWS), path, batch_bytes=100).drop(
        "n_bytes"
    )
    assert to_multiset(counts_df) == Counter(
        (doc_id, len(processor.encode(text or ""))) for doc_id, text in ROWS
    )


def test_exported_documents_are_contiguous_and_sorted_by_id(
    spark, tokenizer_path, tmp_path
):
    path = tokenizer_path(queries.EXPORT_TOKENIZER)
    exported_df = queries.token_export(spark, write_corpus(tmp_path, ROWS))
    actual = collect_sorted(exported_df, "start", "doc_id", "n_tokens", "ids_crc32")
    encoded = [
        (doc_id, np.array([*encode_unchunked(path, text), 2], "<u4"))
        for doc_id, text in ROWS
    ]
    assert Counter(row[1:] for row in actual) == Counter(
        (i, len(ids), zlib.crc32(ids)) for i, ids in encoded
    )
    starts, ids, lengths, _ = zip(*actual)
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    assert list(ids) == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_can_be_memory_mapped(
    spark, tokenizer_path, tmp_path, end_id, dtype
):
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    rows = [(i, generate_text(Random(i), i)) for i in range(40)]
    output_dir, stream = tmp_path / "token files", []
    for shard in (
        write_token_files(make_corpus_df(spark, rows), str(output_dir), path, end_id)
        .orderBy("shard")
        .collect()
    ):
        tokens = np.memmap(output_dir / f"{shard.name}.tokens", dtype, "r")
        offsets = np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")
        assert (shard.base, shard.dtype, offsets[-1]) == (
            len(stream),
            dtype,
            len(tokens),
        )
        assert set(tokens[offsets[1:] - 1]) == {end_id}
        stream += tokens.tolist()
    assert stream == [
        token for _, text in rows for token in (*encode_unchunked(path, text), end_id)
    ]


def test_reads_only_complete_files_listed_in_manifest(spark, tokenizer_path, tmp_path):
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    docs = make_corpus_df(spark, [(1, "some words")])
    [shard] = write_token_files(docs, tmp_path.as_uri(), path, 2).collect()
    (tmp_path / "shard-000000-of-a-lost-task.tokens").write_bytes(b"\1\2\3")
    assert collect_sorted(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    ) == [(1, 0, 3)]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), path, 2)
    (tmp_path / f"{shard.name}.tokens").write_bytes(b"\1\2")
    with pytest.raises(Exception, match="sizes that the manifest records"):
        read_token_files(spark, str(tmp_path)).collect()
