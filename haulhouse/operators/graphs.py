"""Graph algorithms over edge tables. Iterations are checkpointed to shared storage to truncate the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators import skew
from haulhouse.operators.numbering import with_unique_ids
from haulhouse.sources.schema import create_local_df
from haulhouse.sources.scratch import materialize, materialize_with_metrics, release

CHECKPOINT_INTERVAL = 12
# Real node ids start at 1.
TELEPORT_NODE_ID = 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to the smallest node in its component, as `root`.

    Roots themselves are omitted. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), so even long chains converge in a few iterations.
    """
    non_loop_df = edges_df.toDF("one", "other").filter("one <> other")
    oriented_df = non_loop_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    current_df = materialize(oriented_df.distinct(), "edges")
    while not _is_star_forest(current_df):
        previous_df = current_df
        current_df = materialize(
            _small_star(_large_star(current_df)).distinct(), "edges"
        )
        release(previous_df)
    return current_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = edges_by_node.agg(
        F.expr("count(*) AS degree"), F.expr("any(neighbour < node) AS led")
    )
    return degrees_df.selectExpr("count_if(led AND degree > 1) = 0").first()[0]


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of itself and its neighbours. Assumes `root` < `node`."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges_df.join(_min_neighbours(edges_df), "node")
    return joined_df.selectExpr(
        "stack(2, node, lowest, root, lowest) AS (node, root)"
    ).filter("node <> root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one.

    For high-degree nodes, both the aggregation and the subsequent join are spread across tasks.
    """
    return skew.splittable(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over directed (`source`, `target`, positive `length`) edges.

    Returns the minimum `length` of each connected pair, and the fewest `legs` at that length. A shortest path of more
    than k legs starts with one of exactly k, so extending only those by the known paths doubles k in each iteration.
    """
    candidates_df = edges_df.selectExpr(
        "source", "target", "CAST(length AS bigint) AS length", "1 AS legs"
    )
    max_legs, previous_dfs = 1, []
    while True:
        paths_by_pair = candidates_df.filter("source <> target").groupBy(
            "source", "target"
        )
        shortest_df = paths_by_pair.agg(F.expr("min((length, legs)) AS best")).select(
            "source", "target", "best.*"
        )
        paths_df, metrics = materialize_with_metrics(
            shortest_df, "paths", longest=F.count_if(F.col("legs") == max_legs)
        )
        release(*previous_dfs)
        if not metrics["longest"]:
            return paths_df
        extended_df = (
            paths_df.filter(F.col("legs") == max_legs)
            .alias("head")
            .join(paths_df.alias("tail"), F.expr("head.target = tail.source"))
            .selectExpr(
                "head.source",
                "tail.target",
                "head.length + tail.length",
                "head.legs + tail.legs",
            )
        )
        candidates_df = paths_df.union(extended_df)
        max_legs = 2 * max_legs
        previous_dfs = [paths_df]


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from materialised (`source`, `target`, `weight`) edges.

    Teleportation is modelled as a virtual node that keeps its score and contributes 1 to every other node per
    iteration. Dangling nodes would also distribute their score uniformly, so normalising the final scores to sum to 1
    accounts for them.

    Scores increase monotonically, so the residual between checkpoints is the increase in their total. Each iteration
    adds at most `damping` times as much as the previous one. Iteration stops once the bound on the remaining error,
    relative to the total, is within `tolerance`.
    """
    nodes_df = with_unique_ids(
        edges_df.selectExpr("explode(array(source, target)) AS node").distinct(), "id"
    )
    nodes_df = materialize(nodes_df, "nodes")
    transitions_df = materialize(
        _build_transition_matrix(edges_df, nodes_df, damping), "flows"
    )
    scores_df = transitions_df.filter(F.col("source") == TELEPORT_NODE_ID)
    total = 0.0
    decay = damping**CHECKPOINT_INTERVAL
    while True:
        previous_df = scores_df
        for _ in range(CHECKPOINT_INTERVAL):
            scores_df = _multiply_transitions(scores_df, transitions_df)
        total_expr = F.sum(
            F.when(F.col("target") != TELEPORT_NODE_ID, F.col("share")).otherwise(0.0)
        )
        scores_df, metrics = materialize_with_metrics(
            scores_df, "scores", total=total_expr
        )
        release(previous_df)
        residual = metrics["total"] - total
        total = metrics["total"]
        if residual * decay / (1 - decay) <= tolerance * total:
            release(transitions_df)
            return scores_df.join(nodes_df, F.expr("target = id")).select(
                "node", (F.col("share") / total).alias("score")
            )


def _build_transition_matrix(
    edges_df: DataFrame, nodes_df: DataFrame, damping: float
) -> DataFrame:
    """Return the `share` of its score that each `source` id contributes to each `target` id per iteration."""
    out_weights_df = skew.with_group_totals(
        edges_df, ["source"], ["target"], leaving=(F.sum, "weight")
    )
    transitions_df = (
        out_weights_df.join(nodes_df.toDF("source", "source_id"), "source")
        .join(nodes_df.toDF("target", "target_id"), "target")
        .select("source_id", "target_id", F.col("weight") / F.col("leaving") * damping)
    )
    self_loop_df = create_local_df(
        edges_df.sparkSession,
        [(TELEPORT_NODE_ID, TELEPORT_NODE_ID, 1.0)],
        "source bigint, target bigint, share double",
    )
    return self_loop_df.union(
        nodes_df.select(F.lit(TELEPORT_NODE_ID), "id", F.lit(1.0))
    ).union(transitions_df)


def _multiply_transitions(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Multiply two sparse transition matrices, applying `left_df` and then `right_df`."""
    joined_df = left_df.toDF("source", "via", "inward").join(
        right_df.toDF("via", "target", "outward"), "via"
    )
    return joined_df.groupBy("source", "target").agg(
        F.expr("sum(inward * outward) AS share")
    )
