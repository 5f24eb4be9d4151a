"""Connected components of an exact Jaccard self-join of distinct sets.

With elements ordered from rare to common, two similar sets share at least two elements of their prefixes. Such pairs
are found with the size-aware algorithm of Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
(2018):

- A small set enumerates all element pairs of its prefix, and is joined to other small sets on those pairs.
- A large set scans the posting lists of its elements, and counts its co-occurrences with each other set.
- The size boundary between them is chosen to minimize the total cost.

Heavy lists (hot keys), such as those from a large cluster of near-duplicates, are handled first by comparing each
member with a single leader. Sets connected in that step are never paired again, so such a cluster has linear cost.

An *entry* is one set's row in a posting list: the list's `key`, the `set_id`, the set's `size`, and `room`, an upper
bound on its overlap with any set whose first or second common element is this one.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.llm.corpus import shuffle_cleanup, stored
from haulhouse.operators.graphs import connected_components
from haulhouse.operators.skew import splittable
from haulhouse.sources.scratch import release

# Posting lists longer than this are treated as heavy.
MAX_LIGHT_LIST_SIZE = 16
# Posting lists are salted into tiles of about this many entries, so that several tasks can scan one list.
TILE = 1024
# Cost of a subset relative to a scanned entry. A subset is written, then shuffled and sorted several times, while most
# entries are only scanned in memory. On 60,000 sets in lists of about 50, a subset took 8.7 microseconds of CPU time
# and a scanned entry 0.49.
SUBSET_COST = 18


def find_similar_components(
    sets: DataFrame, min_percent: int, boundary: int | None = None
) -> DataFrame:
    """Cluster materialized (`set_id`, `elements`) rows, returning each non-root `node` with its component's `root`.

    The root is the smallest id in the component. Two sets are linked if their Jaccard similarity is at least
    `min_percent`. The sets must be distinct. A set is small if at most `boundary` elements of its prefix can still
    produce a link; `boundary` affects only performance, not the result.
    """
    if not 50 < min_percent <= 100:
        raise ValueError(
            "The similarity must be above 50 percent, so that different sets share two elements to link."
        )
    prefixes = stored(_build_prefix_index(sets, min_percent), "prefixes")
    with shuffle_cleanup(sets.sparkSession):
        leader_components = connected_components(
            _verify_pairs(_pairs_with_leaders(prefixes, min_percent), sets, min_percent)
        )
    grouped = prefixes.join(
        leader_components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    entries = stored(
        _find_cross_group_entries(
            grouped.withColumn("group", F.coalesce("root", "set_id")), min_percent
        ),
        "entries",
    )
    release(prefixes)

    set_costs = entries.groupBy("set_id").agg(
        F.count("*").alias("n_keys"), F.sum("strangers").alias("scan_cost")
    )
    if boundary is None:
        # Collects only one row per prefix length.
        boundary = cheapest_boundary(
            set_costs.groupBy("n_keys").agg(F.count("*"), F.sum("scan_cost")).collect()
        )
    size_classes = set_costs.select(
        "set_id", (F.col("n_keys") > boundary).alias("large")
    )
    classified = stored(entries.join(size_classes, "set_id"), "entries")
    candidates = _scan_candidate_pairs(classified, min_percent)
    if boundary >= 2:
        subsets = stored(
            _find_cross_group_entries(
                stored(
                    _build_element_pair_entries(classified.filter("NOT large")),
                    "subsets",
                ),
                min_percent,
            ),
            "subsets",
        )
        candidates = candidates.union(
            _join_candidate_entries(subsets, subsets, min_percent)
            .select(*_ordered_pair())
            .distinct()
        )
    edges = _verify_pairs(candidates, sets, min_percent)
    with shuffle_cleanup(sets.sparkSession):
        roots = connected_components(edges.union(leader_components))
    release(entries, classified, leader_components)
    return roots


def cheapest_boundary(histogram: Iterable[tuple[int, int, int]]) -> int:
    """Return the small-set size limit that minimizes total cost, given (element count, set count, scan cost) rows."""
    rows = sorted(histogram)
    cost_deltas = accumulate(
        (
            SUBSET_COST * n_sets * comb(n, 2) - scan_cost
            for n, n_sets, scan_cost in rows
        ),
        initial=0,
    )
    return min(zip(cost_deltas, [0, *(n for n, _, _ in rows)]))[1]


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    return (100 + min_percent) * overlap >= min_percent * (size + other_size)


def _passes_positional_filter(min_percent: int) -> Column:
    return _meets_jaccard_threshold(
        F.least("one.room", "other.room"),
        F.col("one.size"),
        F.col("other.size"),
        min_percent,
    )


def _ordered_pair() -> tuple[Column, Column]:
    return F.least("one.set_id", "other.set_id").alias("low"), F.greatest(
        "one.set_id", "other.set_id"
    ).alias("high")


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    entries = sets.select(
        "set_id", F.size("elements").cast("long").alias("size"), "elements"
    )
    entries = entries.select("set_id", "size", F.explode("elements").alias("key"))
    shared_keys = entries.groupBy("key").count().filter("count > 1")
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "key")
    max_overlap = (F.row_number().over(frequency_window) + 1).cast("long")
    ranked = entries.join(splittable(shared_keys), "key").select(
        "key", "set_id", "size", max_overlap.alias("room")
    )
    return ranked.filter(100 * F.col("room") >= min_percent * F.col("size"))


def _pairs_with_leaders(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate pairs between each heavy list's leader and its other members.

    The leader is the set with the highest `room` to `size` ratio. It has the smallest fraction of rarer elements, as
    an original does among its modified copies.
    """
    leader_score = F.struct(
        (F.col("room") / F.col("size")).alias("share"), "set_id", "size", "room"
    )
    list_stats = prefixes.groupBy("key").agg(
        F.count("*").alias("length"), F.max(leader_score).alias("leader")
    )
    leaders = splittable(
        list_stats.filter(F.col("length") > MAX_LIGHT_LIST_SIZE).select(
            "key", "leader.*"
        )
    )
    joined = (
        prefixes.alias("one")
        .join(leaders.alias("other"), "key")
        .filter("one.set_id <> other.set_id")
    )
    return (
        joined.filter(_passes_positional_filter(min_percent))
        .select(*_ordered_pair())
        .distinct()
    )


def _find_cross_group_entries(entries: DataFrame, min_percent: int) -> DataFrame:
    """Keep the entries that could link to a set from another `group` in the same posting list.

    Adds `tiles` (the list's tile count), `outsider` (whether the entry is outside the list's largest group) and
    `strangers` (the estimated number of entries it must be compared with).
    """
    bound_aggs = F.min("size").alias("size"), F.max("room").alias("room")
    group_stats = entries.groupBy("key", "group").agg(
        F.count("*").alias("members"), *bound_aggs
    )
    list_stats = group_stats.groupBy("key").agg(
        F.sum("members").alias("length"),
        F.max(F.struct("members", "group")).alias("largest"),
        F.struct(*bound_aggs).alias("best"),
    )
    joined = entries.join(
        splittable(list_stats.filter("length > largest.members")), "key"
    )
    outside_largest = F.col("group") != F.col("largest.group")
    n_comparisons = F.col("length") - F.when(outside_largest, 1).otherwise(
        F.col("largest.members")
    )
    candidates = joined.filter(
        _meets_jaccard_threshold(
            F.least("room", "best.room"), F.col("size"), F.col("best.size"), min_percent
        )
    )
    extra_columns = {
        "outsider": outside_largest,
        "strangers": n_comparisons,
        "tiles": F.ceil(F.col("length") / TILE),
    }
    return candidates.withColumns(extra_columns).select(
        "key", "set_id", "size", "room", "group", *extra_columns
    )


def _scan_candidate_pairs(entries: DataFrame, min_percent: int) -> DataFrame:
    """Return the candidate pairs that include a large set and co-occur in at least two posting lists.

    The size class is part of the join key, so two small sets are never compared.
    """
    probe_classes = F.when(F.col("large"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    joined = _join_candidate_entries(
        entries.withColumn("large", F.explode(probe_classes)),
        entries,
        min_percent,
        "large",
    )
    return joined.groupBy(*_ordered_pair()).count().filter("count >= 2").drop("count")


def _join_candidate_entries(
    probes: DataFrame, postings: DataFrame, min_percent: int, *extra_join_keys: str
) -> DataFrame:
    """Join entries of the same posting list that are not yet connected and pass the positional filter.

    The two sides are aliased `one` and `other`, and each pair appears once per list.
    """
    probes = probes.filter("outsider").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    postings = postings.withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles"))
    joined = probes.alias("one").join(
        postings.alias("other"), ["key", "tile", *extra_join_keys]
    )
    is_unique_cross_group_pair = F.expr(
        "one.group <> other.group AND (NOT other.outsider OR one.set_id < other.set_id)"
    )
    return joined.filter(
        is_unique_cross_group_pair & _passes_positional_filter(min_percent)
    )


def _build_element_pair_entries(entries: DataFrame) -> DataFrame:
    """Build one entry for each pair of a set's elements in `entries`, keyed by the hash of the pair."""

    def pair_with_later_elements(first: Column, i: Column) -> Column:
        def build_pair_entry(second: Column) -> Column:
            max_overlap = F.least(first["room"], second["room"])
            return F.struct(
                F.xxhash64(first["key"], second["key"]).alias("key"),
                max_overlap.alias("room"),
            )

        return F.transform(F.slice("listed", i + 2, F.size("listed")), build_pair_entry)

    sorted_elements = F.sort_array(F.collect_list(F.struct("key", "room")))
    per_set = entries.groupBy("set_id", "size", "group").agg(
        sorted_elements.alias("listed")
    )
    return per_set.select(
        "set_id",
        "size",
        "group",
        F.inline(F.flatten(F.transform("listed", pair_with_later_elements))),
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    for side in ("low", "high"):
        pairs = pairs.join(
            sets.select(
                F.col("set_id").alias(side), F.col("elements").alias(f"{side}_set")
            ),
            side,
        )
    sizes = (
        F.size(column).cast("long")
        for column in (F.array_intersect("low_set", "high_set"), "low_set", "high_set")
    )
    return pairs.filter(_meets_jaccard_threshold(*sizes, min_percent)).select(
        "low", "high"
    )
