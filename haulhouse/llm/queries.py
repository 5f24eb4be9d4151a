"""Queries that run each operator with production settings on the full tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.llm.collocations import mine_phrases
from haulhouse.llm.corpus import read_table
from haulhouse.llm.decontamination import find_contamination
from haulhouse.llm.identifiers import IDENTIFIER_KINDS
from haulhouse.llm.license_templates import FAMILY_NAMES, TEMPLATES
from haulhouse.llm.licenses import scan_licenses
from haulhouse.llm.lm_scoring import score_documents, train_language_model
from haulhouse.llm.near_duplicates import group_near_duplicates
from haulhouse.llm.packing import pack_documents
from haulhouse.llm.pii import find_personal_data
from haulhouse.llm.quality import evaluate_quality
from haulhouse.llm.repeats import remove_repeats
from haulhouse.llm.token_counts import count_tokens
from haulhouse.llm.token_files import read_token_files, write_token_files
from haulhouse.llm.tokenizer import tokenizer_file
from haulhouse.llm.warc import list_records, pages_to_chunks, read_warc, write_warc
from haulhouse.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
EXPORT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOP_PHRASES = 2000


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one seventh of the documents held out."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
    )
    score_cols = "base_score", "score", "bits_per_byte"
    return score_documents(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), *count_cols, *score_cols
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier span digest, and all redaction spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens and return the position of each chunk."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_file(COUNTING_TOKENIZER)
    )


def token_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        tokenizer_file(EXPORT_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return where each document mentions a common license family, all licenses detected, and the best match score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    family_matches = F.filter(
        matches,
        lambda match: match["template"].isin(*map(TEMPLATES.index, FAMILY_NAMES)),
    )
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it passes the quality filter, and the calibrated rules it violates."""
    evaluated = evaluate_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("reasons", ",").alias("reasons"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_file(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a count and digest of matched items, and a contamination flag."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 200 bytes, and hash the remaining bytes."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum id."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 phrases per language, with counts of the phrase (`a`), its parts (`l`, `r`) and all words (`n`)."""
    phrases = mine_phrases(read_table(spark, sf_dir, "documents")).filter(
        F.col("rank") <= TOP_PHRASES
    )
    count_exprs = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
    )
    return phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's payload size, payload digest and revisit target."""
    output_dir = new_scratch_path(spark, "archive")
    write_warc(pages_to_chunks(read_table(spark, sf_dir, "pages")), output_dir)
    records = list_records(read_warc(spark, output_dir))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
