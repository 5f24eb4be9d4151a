"""Redact PII, and the terms that could re-identify it, using only built-in Spark functions.

Each identifier is a protected entity. Following Sanchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization" (2016), a term t discloses the fraction PMI(e, t) / IC(e) of an entity e, where

    PMI(e, t) = log(N * n(e, t) / (n(e) * n(t)))        IC(e) = log(N / n(e))

Of the N documents, n(e) contain e, n(t) contain t, and n(e, t) contain both, at any distance. A term that reaches the
disclosure threshold is generalised to its prefix (stem), or redacted if the stem also reaches the threshold.

Entities that occur in exactly the same texts have the same counts, as do such terms. Each equivalence *class* is scored
once, so two logs that share thousands of addresses and user names produce a few pairs rather than millions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.corpus import materialize_lookup, with_row_key, stored, row_struct
from haulhouse.llm.expressions import (
    bind,
    sorted_array_contains,
    indices,
    prefix_scan,
    sliding_reduce,
    with_slicer,
)
from haulhouse.llm.identifiers import (
    IDENTIFIER_KINDS,
    IdentifierKind,
    digits,
    find_identifiers,
    find_matches,
    build_name_kind,
)
from haulhouse.operators.skew import splittable
from haulhouse.sources.scratch import release

# A term is a run of letters, or a code or number of four or more characters.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]{4,}+|[\p{L}\p{M}]+"
STEM_LETTERS = 3
REDACTION_MARKER = "[REDACTED]"

# Parts that several identifiers may share are also protected: an email's local part and an IP address's network prefix.
SHARED_PART_PATTERNS = {"email": r"^[^@]+", "ip": r"^[0-9]+\.[0-9]+\.[0-9]+"}

# Near-duplicate detection: words per shingle, Jaccard similarity threshold, and bottom-k sketch size.
_SHINGLE_WORDS = 5
_NEAR_COPY = 0.75
_SKETCH_SIZE = 128
# Approximate number of a text's entity classes that one task pairs with its term classes.
TILE = 128


@dataclass(frozen=True)
class RedactionPolicy:
    """Redaction settings. A term is sanitised if it discloses at least `max_disclosure` of an entity in its document.

    A single co-occurrence makes any rare word look revealing, and exact or near duplicates add no evidence. The term
    and entity must therefore co-occur in more distinct texts than chance explains at the `significance` level, or in at
    least `sure_support` texts, which protects corpora too small for a significance test. `protected_names` are treated
    as entities of kind `name`.
    """

    max_disclosure: float = 0.8
    sure_support: int = 3
    significance: float = 0.05
    protected_names: tuple[str, ...] = ()

    @property
    def fewest_texts(self) -> int:
        """Minimum support in distinct texts. A single co-occurrence is never statistically significant."""
        return min(2, self.sure_support)

    @property
    def kinds(self) -> dict[str, IdentifierKind]:
        names = [name for name in self.protected_names if name]
        return (
            IDENTIFIER_KINDS | {"name": build_name_kind(names)}
            if names
            else IDENTIFIER_KINDS
        )


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's `doc_id` and `spans`: structs of `kind`, `start`, `end` (in code points) and `replacement`.

    Spans are ordered by kind (email, ip, card, phone, name, term), then by start. A revealing term is flagged wherever
    it occurs outside an identifier in a document that contains its entity. A term exactly at the cutoff is flagged.

    Null texts, empty texts and documents without an entity have no spans. Long texts are scanned in full. Rows with a
    null or duplicate id are each scanned, extra columns are ignored, and empty input returns an empty result.
    """
    return _with_revealing_forms(docs, policy).select(
        "doc_id", _find_redaction_spans(policy).alias("spans")
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace the spans found by `find_personal_data` in `text`, preserving all rows and columns.

    A nested span is replaced as part of its enclosing span. If present, `n_chars` is updated for modified texts.
    """
    row = F.col("row")

    def with_text(text: Column) -> Column:
        updated_row = row.withField("text", text)
        if "n_chars" in docs.columns:
            return updated_row.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        return updated_row

    def redact_row(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, bind(_replace(F.col("text"), spans), with_text)
        ).otherwise(row)

    return _with_revealing_forms(docs, policy, row_struct()).select(
        F.inline(F.array(bind(_find_redaction_spans(policy), redact_row)))
    )


def _with_revealing_forms(
    docs: DataFrame, policy: RedactionPolicy, *extra_cols: Column
) -> DataFrame:
    """Return the `with_row_key` rows plus `revealing`, a sorted array of revealing terms and stems (null if none)."""
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = with_row_key(docs).select("text", text_hash)
    n_docs = F.lit(float(rows.count()))
    entity_classes = _build_entity_classes(rows, n_docs, policy)
    max_n_form = F.max("max_n_form").alias("max_n_form")
    texts = materialize_lookup(
        entity_classes.groupBy("text_hash").agg(
            max_n_form, F.ceil(F.count("*") / TILE).alias("tiles")
        ),
        "texts",
    )
    forms = _build_form_classes(rows, texts, policy)
    pairs = _pairs(entity_classes, forms, texts)
    pair_keys = ["entity_class", "form_class"]

    pair_counts = pairs.groupBy(
        *pair_keys, "n_entity", "entity_texts", "n_form", "n_terms"
    ).agg(
        F.sum("n_copies").alias("n_both"),
        F.count("*").alias("shared_texts"),
        F.min("text_hash").alias("first_text"),
    )
    pair_counts = stored(pair_counts, "together")
    inverse_frequency = n_docs / F.col("n_entity")
    disclosure = F.try_divide(
        F.log(inverse_frequency * F.col("n_both") / F.col("n_form")),
        F.log(inverse_frequency),
    )
    is_testable = F.expr("n_form - n_both + shared_texts > 1").cast("int")
    test_counts = pair_counts.groupBy("entity_class").agg(
        F.sum(is_testable * F.col("n_terms")).alias("n_tested")
    )
    candidates = pair_counts.filter(
        F.round(disclosure, 9) >= policy.max_disclosure
    ).join(splittable(test_counts), "entity_class")
    candidates = stored(candidates.filter(_is_significant(n_docs, policy)), "suspects")

    # Retest the few remaining candidate pairs with near duplicates excluded from their counts.
    cooccurrences = stored(
        pairs.join(candidates, pair_keys).select(*pair_keys, "text_hash", "first_text"),
        "meetings",
    )
    duplicate_counts = (
        cooccurrences.join(
            _find_near_duplicates(cooccurrences, rows),
            ["text_hash", "first_text"],
            "left_semi",
        )
        .groupBy(pair_keys)
        .count()
    )
    adjusted_counts = {
        name: F.col(name) - F.coalesce("count", F.lit(0))
        for name in ("shared_texts", "entity_texts")
    }
    significant_pairs = (
        candidates.join(duplicate_counts, pair_keys, "left")
        .withColumns(adjusted_counts)
        .filter(_is_significant(n_docs, policy))
    )
    revealing = forms.join(
        cooccurrences.join(splittable(significant_pairs), pair_keys, "semi"),
        ["text_hash", "form_class"],
        "semi",
    )
    revealing = revealing.groupBy("text_hash").agg(
        F.sort_array(F.collect_list("form")).alias("revealing")
    )
    form_bytes = F.aggregate(
        "revealing",
        F.lit(0).cast("long"),
        lambda total, form: total + 24 + F.octet_length(form),
    )
    revealing = materialize_lookup(revealing, "revealing", form_bytes)
    release(entity_classes, forms, pair_counts, candidates, cooccurrences)
    return (
        with_row_key(docs, *extra_cols)
        .select("*", text_hash)
        .join(revealing, "text_hash", "left")
    )


def _build_entity_classes(
    rows: DataFrame, n_docs: Column, policy: RedactionPolicy
) -> DataFrame:
    """Return each text's recurring entity classes with counts and `max_n_form`, a revealing form's maximum frequency."""
    mentions = rows.select(
        "text_hash", F.explode(_hash_entities(policy)).alias("entity")
    )
    mentions = stored(
        mentions.groupBy("entity", "text_hash").agg(F.count("*").alias("n_copies")),
        "mentions",
    )
    counts = F.sum("n_copies").alias("n_entity"), F.count("*").alias("entity_texts")
    entities = mentions.groupBy("entity").agg(
        *counts, F.bit_xor("text_hash").alias("entity_class")
    )
    entity_classes = mentions.join(
        splittable(entities.filter(F.col("entity_texts") >= policy.fewest_texts)),
        "entity",
    )
    # A form with a higher document frequency would miss the cutoff even if it occurred in all of the entity's documents.
    max_n_form = F.ceil(
        F.col("n_entity")
        * F.pow(n_docs / F.col("n_entity"), 1 - policy.max_disclosure + 1e-9)
    )
    entity_classes = stored(
        entity_classes.drop("entity").distinct().withColumn("max_n_form", max_n_form),
        "held",
    )
    release(mentions)
    return entity_classes


def _build_form_classes(
    rows: DataFrame, texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each `form` in `texts` that is rare enough to reveal one of their entities, with its class and count."""
    form = F.explode(_extract_forms(F.col("text"))).alias("form")
    doc_frequencies = (
        rows.select(form).groupBy("form").agg(F.count("*").alias("n_form"))
    )
    forms = (
        rows.join(texts, "text_hash")
        .select("text_hash", "max_n_form", form)
        .join(splittable(doc_frequencies), "form")
    )
    rare_forms = forms.filter(
        F.col("n_form").between(policy.fewest_texts, F.col("max_n_form"))
    )
    rare_forms = stored(rare_forms.drop("max_n_form").distinct(), "forms")
    form_class = F.xxhash64(
        F.bit_xor("text_hash"), F.max("n_form"), F.col("form").endswith("*")
    ).alias("form_class")
    classified_forms = stored(
        rare_forms.join(splittable(rare_forms.groupBy("form").agg(form_class)), "form"),
        "forms",
    )
    release(rare_forms)
    return classified_forms


def _pairs(held: DataFrame, forms: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each text's entity classes (`held`) with its form classes. `n_terms` counts a class's non-stem forms."""
    n_terms = F.count_if(~F.col("form").endswith("*")).alias("n_terms")
    tile_counts = texts.select("text_hash", "tiles")
    form_classes = (
        forms.groupBy("text_hash", "form_class", "n_form")
        .agg(n_terms)
        .join(tile_counts, "text_hash")
    )
    form_classes = form_classes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).drop("tiles")
    salted_entities = held.join(tile_counts, "text_hash").withColumn(
        "tile", F.pmod("entity_class", "tiles")
    )
    # The join output can be far larger than either input, which Spark would otherwise coalesce into one task or broadcast.
    join_keys = ["text_hash", "tile"]
    n_partitions = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        salted_entities.repartition(n_partitions, *join_keys)
        .hint("merge")
        .join(form_classes, join_keys)
    )
    return pairs.filter("n_form <= max_n_form")


def _find_near_duplicates(cooccurrences: DataFrame, rows: DataFrame) -> DataFrame:
    """Find each `text_hash` that is a near duplicate of the `first_text` of one of its entity-form pairs."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
    shingles = sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), _SHINGLE_WORDS, F.xxhash64
    )
    candidate_rows = rows.join(
        materialize_lookup(cooccurrences.select("text_hash").distinct(), "involved"),
        "text_hash",
        "left_semi",
    )
    sketches = candidate_rows.select(
        "text_hash", _bottom_k_sketch(shingles).alias("sketch")
    ).dropDuplicates(["text_hash"])
    sketches = stored(sketches, "sketches")
    text_pairs = (
        cooccurrences.select("text_hash", "first_text")
        .filter("text_hash <> first_text")
        .distinct()
    )
    text_pairs = text_pairs.join(sketches, "text_hash").join(
        sketches.toDF("first_text", "first_sketch"), "first_text"
    )
    union_sketch = _bottom_k_sketch(F.concat("sketch", "first_sketch"))
    shared_hashes = F.array_intersect(
        union_sketch, F.array_intersect("sketch", "first_sketch")
    )
    return text_pairs.filter(
        F.size(shared_hashes) >= _NEAR_COPY * F.greatest(F.size(union_sketch), F.lit(1))
    )


def _bottom_k_sketch(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, _SKETCH_SIZE)


def _is_significant(n_docs: Column, policy: RedactionPolicy) -> Column:
    """Test whether an entity and a form co-occur in more distinct texts than chance explains.

    The first co-occurrence only defines the pair. The probability of the rest is a hypergeometric tail, approximated by
    its union bound, which is exact for an exclusive pair. The Bonferroni correction counts the entity's terms that could
    have co-occurred with it again. Stems need no correction: they only determine how an already flagged term is replaced.
    """
    n_additional = F.col("shared_texts") - 1
    n_with_entity = F.col("entity_texts") - 1
    n_with_form = F.col("n_form") - F.col("n_both") + n_additional
    population_size = n_docs - F.col("n_entity") + n_with_entity

    def update_tail_bound(acc: Column, i: Column) -> Column:
        return (
            acc
            * (n_with_entity - i)
            / (i + 1)
            * (n_with_form - i)
            / (population_size - i)
        )

    p_value = F.aggregate(
        indices(n_additional), F.lit(1.0), update_tail_bound
    ) * F.expr("IF(n_terms = 0, 1, n_tested)")
    has_enough_support = F.col("shared_texts") >= policy.sure_support
    return (
        F.when(has_enough_support, True)
        .when(n_additional > 0, p_value <= policy.significance)
        .otherwise(False)
    )


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, STEM_LETTERS), F.lit("*"))


def _extract_forms(text: Column) -> Column:
    """Return a text's distinct lowercase terms and the stems they would be generalised to."""
    terms = F.transform(
        F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda term: F.lower(term)
    )
    return bind(
        terms,
        lambda bound_terms: F.array_union(bound_terms, F.transform(bound_terms, _stem)),
    )


def _hash_entities(policy: RedactionPolicy) -> Column:
    """Return the distinct hashes of the identifiers in `text` and of their parts matching `SHARED_PART_PATTERNS`."""

    def hash_identifier(span: Column) -> Column:
        kind = span["kind"]
        value = F.when(kind.isin("card", "phone"), digits(span["value"])).otherwise(
            F.lower(span["value"])
        )
        parts = (
            F.when(kind == name, F.regexp_extract(value, pattern, 0))
            for name, pattern in SHARED_PART_PATTERNS.items()
        )
        return F.array(
            F.xxhash64(kind, value), F.xxhash64(kind, F.coalesce(*parts, value))
        )

    return F.array_distinct(
        F.flatten(
            F.transform(find_identifiers(F.col("text"), policy.kinds), hash_identifier)
        )
    )


def _find_redaction_spans(policy: RedactionPolicy) -> Column:
    text = F.col("text")
    revealing = F.col("revealing")

    def with_replacement(span: Column) -> Column:
        value = span["value"]
        has_safe_stem = (F.length(value) > STEM_LETTERS) & ~sorted_array_contains(
            revealing, _stem(F.lower(value))
        )
        placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        replacement = (
            F.when(span["kind"] != "term", placeholder)
            .when(has_safe_stem, _stem(value))
            .otherwise(REDACTION_MARKER)
        )
        return span.withField("replacement", replacement).dropFields("value")

    def append_term_spans(identifiers: Column) -> Column:
        terms = F.filter(
            find_matches(text, TERM_PATTERN, "term"),
            lambda span: sorted_array_contains(revealing, F.lower(span["value"])),
        )
        return F.when(
            revealing.isNotNull(),
            F.concat(identifiers, _terms_outside_identifiers(terms, identifiers)),
        ).otherwise(identifiers)

    return F.transform(
        bind(find_identifiers(text, policy.kinds), append_term_spans), with_replacement
    )


def _terms_outside_identifiers(terms: Column, identifiers: Column) -> Column:
    """Return the spans in `terms` that are not contained in any span of `identifiers`, ordered by start."""

    def with_sort_key(span: Column) -> Column:
        position_keys = span["start"].alias("start"), (-span["end"]).alias(
            "longest_first"
        )
        return F.struct(
            *position_keys,
            (span["kind"] == "term").alias("terms_last"),
            span.alias("span"),
        )

    def filter_uncovered_terms(sorted_spans: Column, max_ends: Column) -> Column:
        def is_uncovered_term(span: Column, i: Column) -> Column:
            return (span["kind"] == "term") & (
                span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            )

        return F.filter(sorted_spans, is_uncovered_term)

    def scan_and_filter(sorted_spans: Column) -> Column:
        return bind(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: filter_uncovered_terms(sorted_spans, max_ends),
        )

    return bind(
        F.sort_array(F.transform(F.concat(identifiers, terms), with_sort_key))["span"],
        scan_and_filter,
    )


def _replace(text: Column, spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span.alias("span"),
        )

    def rebuild_text(
        sorted_spans: Column,
        max_ends: Column,
        slice_text: Callable[[Column, Column], Column],
    ) -> Column:
        def build_fragment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["end"] > prev_end,
                F.concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, build_fragment), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return bind(
            max_ends,
            lambda bound_ends: with_slicer(
                text,
                lambda slice_text: rebuild_text(sorted_spans, bound_ends, slice_text),
            ),
        )

    return bind(
        F.sort_array(F.transform(spans, with_sort_key))["span"], apply_replacements
    )
