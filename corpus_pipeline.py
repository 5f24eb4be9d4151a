"""Pipeline that cleans raw documents and packs their tokens into training sequences.

The input directory contains the `documents`, `labels` and `benchmark` tables. Each stage consumes the full output of
the previous one. Every stage except the last preserves the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulhouse.llm.corpus import shuffle_cleanup, read_table
from haulhouse.llm.decontamination import drop_contaminated
from haulhouse.llm.near_duplicates import drop_near_duplicates
from haulhouse.llm.packing import pack_documents
from haulhouse.llm.pii import sanitise
from haulhouse.llm.quality import drop_low_quality_documents
from haulhouse.llm.queries import COUNTING_TOKENIZER
from haulhouse.llm.tokenizer import tokenizer_file
from haulhouse.sources.files import Folder
from haulhouse.sources.layer import Layer, TableNotReadyError
from haulhouse.sources.schema import table
from haulhouse.sources.scratch import scratch_scope

INPUTS = ("documents", "labels", "benchmark")
RESULTS = "stages"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule or a threshold validated against the labels.

    Null and empty texts are dropped, long texts are not truncated, and a ratio equal to its threshold passes. Each row
    is evaluated on its own text, even with a null or duplicate id, and a null language forms its own stratum. Other
    columns pass through unchanged, and empty input produces empty output.
    """
    return drop_low_quality_documents(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id (nulls last) in each cluster.

    Ties on id are broken by text hash, and identical rows collapse to one. Null and empty texts never match, and long
    texts are not truncated. Other columns pass through unchanged, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts are kept, and long texts are not truncated. Each row is evaluated on its own text, even with a
    null or duplicate id. Other columns pass through unchanged, and empty input produces empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and terms that reveal them. Nested spans are replaced as part of the outer span.

    All rows are kept, including those with a null or duplicate id. Null and empty texts are unchanged, and long texts
    are not truncated. `n_chars` is updated when the text changes, other columns pass through unchanged, and empty
    input produces empty output.
    """
    return sanitise(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into training sequences, returning one row per document chunk with its `doc_id`.

    A null or empty text yields only the end token, and texts over the maximum sequence length are split. Chunks of
    equal length are ordered by id, and rows with a null or duplicate id are each packed. Other columns are ignored,
    and empty input produces no chunks.
    """
    return pack_documents(docs, tokenizer_file(COUNTING_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages and return the output of the last one.

    Each output is checkpointed as Parquet under `output_dir` (default: the session's shared scratch directory) and read
    back for the next stage. An interrupted run resumes after its last completed stage unless an input has changed.
    """
    layer = Layer(spark, output_dir, RESULTS)
    input_fingerprints = {
        name: Folder(spark, f"{sf_dir}/{name}.parquet").stamp() for name in INPUTS
    }
    if input_fingerprints != layer.marks.get("inputs"):
        layer.publish(drop=layer.parts(), inputs=input_fingerprints)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not layer.parts(table(name)):
            part = layer.new_part(table(name))
            with scratch_scope(), shuffle_cleanup(spark):
                stage(spark, docs, sf_dir).write.parquet(layer.location(part))
            layer.publish([part])
        docs = _read_result(layer, name)
    return docs


def read_stage_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the output of a completed stage. Use `personal_data` for the cleaned texts."""
    return _read_result(Layer(spark, output_dir, RESULTS), name)


def _read_result(layer: Layer, name: str) -> DataFrame:
    if not (parts := layer.parts(table(name))):
        raise TableNotReadyError(f"{layer.folder.path} holds no finished {name} stage")
    return layer.spark.read.parquet(layer.location(*parts))
