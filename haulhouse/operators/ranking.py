"""Rankings within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within_group(
    scores_df: DataFrame, group_col: str, item_col: str, score_col: str
) -> DataFrame:
    """Add a 1-based `rank` by descending score with nulls last, breaking ties by ascending item.

    `scores_df` must already have one row per group and item.
    """
    window = Window.partitionBy(group_col).orderBy(
        F.desc_nulls_last(score_col), item_col
    )
    return scores_df.withColumn("rank", F.row_number().over(window))


def pivot_top_n(
    scores_df: DataFrame,
    group_col: str,
    item_col: str,
    score_col: str,
    n: int,
    prefix: str,
) -> DataFrame:
    """Pivot each group's top `n` items into columns `<prefix>_1` to `<prefix>_<n>`, padded with nulls."""
    top_n_df = rank_within_group(scores_df, group_col, item_col, score_col).filter(
        F.col("rank") <= n
    )
    pivot_exprs = [
        f"max(IF(rank = {rank}, {item_col}, NULL)) AS {prefix}_{rank}"
        for rank in range(1, n + 1)
    ]
    return top_n_df.groupBy(group_col).agg(*map(F.expr, pivot_exprs))
