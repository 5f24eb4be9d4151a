"""Quality filters with cutoffs calibrated to bound the false rejection rate.

This follows Angelopoulos et al., "Learn then Test" (2021). One third of the labelled texts is used to propose candidate
cutoffs, ordered from lenient to strict. On the other two thirds, each stratum accepts candidates in order while the
exact binomial (Clopper-Pearson) upper bound on its false rejection rate stays within the limit. Fixed-sequence testing
needs no correction across candidates, and a Bonferroni correction makes the guarantee hold for all strata at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.corpus import with_row_key, stored, row_struct
from haulhouse.llm.text_measures import TEXT_METRICS, text_metrics
from haulhouse.sources.scratch import release

# Base rules, which reject a text regardless of the labels.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule is a (numerator, denominator) ratio from 0 to 1, and rejects texts whose ratio exceeds its cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
    "echoes": ("n_echoes", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
# Ratios are rounded up to thousandths. None exceeds `CUTOFF_STEPS`, so that cutoff disables a rule.
CUTOFF_STEPS = 1000
# False rejection penalty for each candidate: how many bad texts a rule must reject to justify rejecting a good one.
PENALTIES = (1000, 100, 30, 10, 3)


@dataclass(frozen=True)
class QualityGuarantee:
    """Calibration target: with the given `confidence`, reject at most `max_false_rejection` of each stratum's good texts.

    Texts that fail the base rules are not counted. `stratum` names the column to stratify by; if it is missing, all
    documents form a single stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, guarantee: QualityGuarantee = QualityGuarantee()
) -> DataFrame:
    """Return each row's `doc_id`, `TEXT_METRICS`, `base_failed`, `kept`, and violated calibrated rules as `reasons`.

    `labels` assigns some `doc_id`s a `quality` of 1 (good) or 0. Null labels are ignored. Duplicate texts count as one
    observation, which is good if any of them is. Null is treated as a separate stratum. A stratum with too few labels
    to certify any cutoff uses only the base rules. A ratio equal to its cutoff passes.

    Null or empty texts fail the base rules, and long texts are measured in full. Rows with a null or duplicate id are
    each evaluated on their own text, extra columns are ignored, and empty input returns an empty result.
    """
    metrics = stored(_with_quality_metrics(docs, guarantee), "measures")
    evaluated = _apply_cutoffs(metrics, _calibrate(metrics, labels, guarantee))
    return evaluated.select("doc_id", *TEXT_METRICS, "base_failed", "kept", "reasons")


def drop_low_quality_documents(
    docs: DataFrame, labels: DataFrame, guarantee: QualityGuarantee = QualityGuarantee()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. Recomputing metrics is cheaper than shuffling the texts."""
    cutoffs = certify_cutoffs(docs, labels, guarantee)
    return (
        _apply_cutoffs(_with_quality_metrics(docs, guarantee, row_struct()), cutoffs)
        .filter("kept")
        .select("row.*")
    )


def certify_cutoffs(
    docs: DataFrame, labels: DataFrame, guarantee: QualityGuarantee = QualityGuarantee()
) -> DataFrame:
    """Return the certified `cutoffs` of each `stratum` that has any, in thousandths and in `RULES` order.

    The cutoffs rejected `n_rejected` of `n_good` held-out texts, certifying a false rejection rate of at most `bound`.
    """
    return _calibrate(_with_quality_metrics(docs, guarantee), labels, guarantee)


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which at most `failures` in `trials` has probability `alpha`."""
    if failures >= trials:
        return 1.0
    # Truncate the sum: at rates above the observed one, earlier terms are below floating-point precision.
    counts = np.arange(max(0, failures - 40 * math.isqrt(failures) - 40), failures + 1)
    log_coefficients = np.array(
        [
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            for k in counts
        ]
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        tail = np.exp(
            log_coefficients
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail > alpha else (low, rate)
    return high


def _with_quality_metrics(
    docs: DataFrame, guarantee: QualityGuarantee, *extra_cols: Column
) -> DataFrame:
    stratum = (
        F.col(guarantee.stratum) if guarantee.stratum in docs.columns else F.lit(None)
    )
    rows = with_row_key(docs, stratum.cast("string").alias("stratum"), *extra_cols)
    rows = rows.withColumn("text_hash", F.xxhash64("text")).withColumn(
        "counts", text_metrics("text")
    )
    ratio_exprs = (
        f"int(ceil({CUTOFF_STEPS} * ({numerator}) / greatest({denominator}, 1)))"
        for numerator, denominator in RULES.values()
    )
    return (
        rows.select("*", "counts.*")
        .drop("text", "counts")
        .withColumns(
            {
                "shares": F.array(*map(F.expr, ratio_exprs)),
                "base_failed": F.expr(BASE_FAILURE_CONDITION),
            }
        )
    )


def _calibrate(
    metrics: DataFrame, labels: DataFrame, guarantee: QualityGuarantee
) -> DataFrame:
    binary_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("quality").cast("int") > 0).alias("good")
    ).dropna()
    labelled = metrics.filter("NOT base_failed").join(binary_labels, "doc_id")
    examples = stored(
        labelled.groupBy("stratum", "text_hash", "shares").agg(
            F.max("good").alias("good")
        ),
        "examples",
    )
    is_training = F.pmod("text_hash", F.lit(3)) == 0
    candidates = _propose_candidate_cutoffs(examples.filter(is_training))
    cutoffs = stored(
        _select_certified_cutoffs(
            examples.filter(~is_training & F.col("good")), candidates, guarantee
        ),
        "cutoffs",
    )
    release(examples)
    return cutoffs


def _propose_candidate_cutoffs(examples: DataFrame) -> list[list[int]]:
    """Build candidate cutoffs by greedily selecting the rule with the highest gain on texts that pass earlier rules.

    For each penalty, a rule gets the cutoff that maximises its gain. Ties resolve to the middle cutoff.
    """

    def select_best_cutoff(gains: np.ndarray) -> int:
        tied_cutoffs = np.flatnonzero(gains == gains.max())
        return (
            int(tied_cutoffs[len(tied_cutoffs) // 2])
            if gains.max() > 0
            else CUTOFF_STEPS
        )

    candidates = np.full((len(PENALTIES), len(RULES)), CUTOFF_STEPS)
    while (gains := _compute_gains(examples)).max() > 0:
        rule = int(gains[-1].max(axis=1).argmax())
        candidates[:, rule] = np.minimum.accumulate(
            [select_best_cutoff(penalty_gains) for penalty_gains in gains[:, rule]]
        )
        examples = examples.filter(F.col("shares")[rule] <= int(candidates[-1, rule]))
    return candidates.tolist()


def _compute_gains(examples: DataFrame) -> np.ndarray:
    """Return the count of rejected bad texts minus the false rejection penalty, indexed by [penalty, rule, cutoff]."""
    counts = np.zeros((2, len(RULES), CUTOFF_STEPS + 1), np.int64)
    histogram = (
        examples.select(F.col("good").cast("int"), F.posexplode("shares"))
        .groupBy("good", "pos", "col")
        .count()
    )
    for label, rule, ratio, count in histogram.collect():
        counts[label, rule, ratio] = count
    bad_rejected, good_rejected = counts.sum(axis=2, keepdims=True) - counts.cumsum(
        axis=2
    )
    # Add a pseudocount of one false rejection so a rule cannot overfit to a few bad texts.
    return np.array(
        [bad_rejected - penalty * (good_rejected + 1) for penalty in PENALTIES]
    )


def _select_certified_cutoffs(
    good_examples: DataFrame, candidates: list[list[int]], guarantee: QualityGuarantee
) -> DataFrame:
    candidate_cols = [F.lit(cutoffs) for cutoffs in candidates]
    candidate_stats = [
        F.struct(
            c.alias("cutoffs"),
            F.count_if(F.size(_violated_rules(c)) > 0).alias("n_rejected"),
        )
        for c in candidate_cols
    ]
    strata = good_examples.groupBy("stratum").agg(
        F.count("*").alias("n_good"), F.array(*candidate_stats).alias("trials")
    )
    alpha = (1 - guarantee.confidence) / max(1, strata.count())

    @F.arrow_udf("double")
    def upper_bound_udf(failures: pa.Array, totals: pa.Array) -> pa.Array:
        pairs = zip(failures.to_pylist(), totals.to_pylist())
        return pa.array(
            [binomial_upper_bound(k, n, alpha) for k, n in pairs], pa.float64()
        )

    candidate_bounds = (
        strata.select(
            "stratum", "n_good", F.posexplode("trials").alias("rung", "trial")
        )
        .select("stratum", "rung", "trial.*", "n_good")
        .withColumn(
            "bound", upper_bound_udf.asNondeterministic()("n_rejected", "n_good")
        )
    )
    # Each candidate rejects everything the previous one does, so this filter is equivalent to stopping at the first failure.
    certified = candidate_bounds.filter(
        (F.col("bound") <= guarantee.max_false_rejection)
        & (F.array_min("cutoffs") < CUTOFF_STEPS)
    )
    strictest = F.max_by(F.struct("cutoffs", "n_rejected", "n_good", "bound"), "rung")
    return (
        certified.groupBy("stratum")
        .agg(strictest.alias("highest"))
        .select("stratum", "highest.*")
    )


def _violated_rules(cutoffs: Column) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(F.col("shares")[i] > cutoffs[i], name)
                for i, name in enumerate(RULES)
            )
        )
    )


def _apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    certified = cutoffs.select(F.col("stratum").alias("certified"), "cutoffs")
    rows = metrics.join(certified, F.expr("stratum <=> certified"), "left")
    rows = rows.withColumn("reasons", _violated_rules(F.col("cutoffs")))
    return rows.withColumn("kept", F.expr("NOT base_failed AND size(reasons) = 0"))
