"""The stages in their order, and what all operators have in common."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from haulhouse.llm import corpus, queries
from tests.compare import collect_sorted
from tests.llm.corpora import (
    mutate_text,
    make_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)

QUERIES = [
    queries.language_model_scores,
    queries.personal_data,
    queries.sequence_packing,
    queries.token_export,
    queries.license_scan,
    queries.quality_rules,
    queries.token_counts,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.near_duplicates,
]


def test_each_stage_acts_on_what_the_one_before_it_kept(
    spark, tokenizer_path, tmp_path
):
    random = Random(14)
    clean, original, item, other = (generate_text(random, 80) for _ in range(4))
    # The address is made up.
    texts = [
        clean,
        original,
        mutate_text(random, original, 1),
        f"{generate_text(random, 60)} {item}",
        f"{other} ann@example.com",
    ]
    texts.append(long := generate_text(random, 40_000))
    folder = write_corpus(
        tmp_path / "in",
        with_edge_case_rows(texts),
        benchmark=[(1, item)],
        labels=[(100, 1), (None, None)],
    )
    packed = corpus_pipeline.run(spark, folder, str(tmp_path / "out"))

    stages = [
        corpus_pipeline.read_stage_result(spark, tmp_path / "out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        for stage in stages
    )
    assert [stage.count() for stage in stages] == [12, 5, 4, 4]
    kept = [(-(2**63), original), (100, clean), (104, f"{other} [EMAIL]"), (105, long)]
    assert collect_sorted(stages[-1], "doc_id", "text") == kept
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    placed = collect_sorted(
        packed.groupBy("doc_id").agg(F.sum("n_tokens"), F.count("*") > 1)
    )
    assert placed == [
        (doc_id, len(tokenizer.encode(text)) + 1, text is long) for doc_id, text in kept
    ]


def test_a_stopped_run_continues_after_its_last_stage_and_leaves_no_scratch_tables(
    spark, tmp_path, monkeypatch
):
    def stage(name: str):
        def work(spark, docs, sf_dir):
            calls.append(name)
            copy = corpus.stored(docs, name)
            scratch_files.extend(copy.inputFiles())
            return copy.where(F.assert_true(F.lit(len(calls) != 2)).isNull())

        return name, work

    calls = []
    scratch_files = []
    folder = write_corpus(tmp_path / "in", [(1, "a")])
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second")])
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, folder, tmp_path)
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.read_stage_result(spark, tmp_path, "second")
    assert collect_sorted(corpus_pipeline.run(spark, folder, tmp_path), "text") == [
        ("a",)
    ]
    assert collect_sorted(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path / "new", [(1, "b")]), tmp_path
        ),
        "text",
    ) == [("b",)]
    assert calls == ["first", "second", "second", "first", "second"]
    assert not any(Path(file.removeprefix("file:")).exists() for file in scratch_files)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, "")]], ids=["no rows", "no text"]
)
@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_tables_with_nothing_to_read(spark, tokenizer_path, tmp_path, query, rows):
    result = query(spark, write_corpus(tmp_path, rows)).collect()
    assert len(result) == (0 if query is corpus_pipeline.run else len(rows))


@pytest.mark.parametrize(
    "query", [*QUERIES, queries.phrase_collocations], ids=lambda query: query.__name__
)
def test_no_step_pairs_all_rows_or_sorts_them_in_one_task(
    spark, tokenizer_path, tmp_path, monkeypatch, capsys, query
):
    def explained(
        writer: DataFrameWriter, path: str, write=DataFrameWriter.parquet
    ) -> None:
        writer._df.explain()
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    text = generate_text(Random(15), 60)
    query(
        spark,
        write_corpus(tmp_path, [(1, text), (2, f"{text} more")], [(1, text)], [(1, 1)]),
    ).explain()
    plans = capsys.readouterr().out
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*SinglePartition",
        plans,
    )
    if query in (queries.personal_data, queries.benchmark_contamination):
        assert not re.search("Python|Arrow|Pandas|ExistingRDD", plans)


@pytest.mark.parametrize(
    "limit, is_broadcast", [(corpus.MAX_BROADCAST_BYTES, True), (100, False)]
)
def test_findings_are_broadcast_only_up_to_their_limit(
    spark, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = make_corpus_df(session, [(1, "a"), (1, "b"), (None, "b"), (0, "b")])
    kept = corpus.anti_join_by_key(
        docs, corpus.with_row_key(docs).where("text = 'a' OR doc_id IS NULL")
    )
    kept.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert collect_sorted(kept, "doc_id", "text") == [(0, "b"), (1, "b")]


@pytest.mark.parametrize("chosen", [None, "1m"])
def test_arrow_batches_are_made_smaller_unless_their_size_was_chosen(spark, chosen):
    session = spark.newSession()
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if chosen:
        session.conf.set(setting, chosen)
    corpus.with_row_key(make_corpus_df(session, []))
    assert session.conf.get(setting) == (chosen or str(corpus.ARROW_BATCH_BYTES))
