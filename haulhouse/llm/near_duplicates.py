"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.corpus import (
    KEY_COLUMNS,
    materialize_lookup,
    with_row_key,
    stored,
    row_struct,
    anti_join_by_key,
)
from haulhouse.llm.set_join import find_similar_components
from haulhouse.llm.shingles import shingle_documents
from haulhouse.operators.skew import splittable
from haulhouse.sources.scratch import release


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    boundary: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least `min_percent` (inclusive).
    Shingles are compared by 64-bit hash, and identical sets are deduplicated before the join. `boundary` overrides the
    cost model in `set_join`.

    Null, empty or blank texts have no shingles and match nothing. Rows with null or duplicate ids are each matched on
    their own text, and `component_id` is null only if every id in the component is null. Extra columns are ignored, and
    empty input returns an empty result.
    """
    return _with_representatives(docs, shingle_words, min_percent, boundary).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` group, unchanged.

    Ties on id are broken by text hash. Rows with the same id and text are deduplicated to one.
    """
    assignments = _with_representatives(docs, shingle_words, min_percent, None)
    is_representative = (F.struct(*KEY_COLUMNS) == F.col("head")).alias("is_head")
    key_counts = (
        assignments.select(*KEY_COLUMNS, is_representative)
        .groupBy(*KEY_COLUMNS, "is_head")
        .count()
    )
    duplicate_keys = stored(key_counts.filter("NOT is_head OR count > 1"), "surplus")
    repeated_representatives = materialize_lookup(
        duplicate_keys.filter("is_head").select(*KEY_COLUMNS), "repeated"
    )
    deduplicated = (
        with_row_key(docs, row_struct())
        .join(repeated_representatives, KEY_COLUMNS, "left_semi")
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )
    return (
        anti_join_by_key(docs, duplicate_keys)
        if repeated_representatives.isEmpty()
        else anti_join_by_key(docs, duplicate_keys).union(deduplicated)
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, min_percent: int, boundary: int | None
) -> DataFrame:
    """Return each row with its `component_id` and `head`, the `KEY_COLUMNS` of the component's representative row."""
    shingled = shingle_documents(docs, shingle_words, min_percent)
    rank = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.struct(*KEY_COLUMNS).alias("key"),
    )
    by_digest = shingled.filter(F.isnotnull("digest")).groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min(rank).alias("rank"), F.first("shingles").alias("elements")
    )
    sets = stored(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"
    )

    roots = find_similar_components(sets, min_percent, boundary)
    components = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    components = components.select(
        "digest", "rank", F.coalesce("root", "set_id").alias("root")
    )
    min_ranks = components.groupBy("root").agg(F.min("rank").alias("best"))
    representatives = stored(
        components.join(splittable(min_ranks), "root").select("digest", "best"), "heads"
    )
    release(sets, roots)

    empty_docs = shingled.filter(F.isnull("digest")).withColumn("best", rank)
    assignments = shingled.join(representatives, "digest").unionByName(empty_docs)
    return assignments.selectExpr(
        "doc_id",
        *KEY_COLUMNS,
        "n_shingles",
        "best.doc_id AS component_id",
        "best.key AS head",
    )
