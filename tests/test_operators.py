"""Tests for the generic operators against brute-force reference results."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from haulhouse.operators.merging import MergedTable, make_aggregator
from haulhouse.operators.numbering import with_row_numbers
from haulhouse.operators.ranking import pivot_top_n
from haulhouse.operators.running import (
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from haulhouse.operators.skew import detect_hot_keys, with_group_totals
from haulhouse.sources.layer import Layer
from haulhouse.sources.schema import Field, create_local_df, table
from tests.compare import collect_sorted

COUNTS = table("counts", Field("id", "int"), Field("amount", "bigint"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data spans multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def events() -> list[tuple]:
    """Return rows with two hot keys and many regular keys. Hot key 0 has a run of nulls spanning entire slices."""
    rng = Random(3)
    keys = [rng.choice([0, 1, rng.randrange(200)]) for _ in range(900)]
    return [
        (k, n, None if k == 0 and 100 < n < 700 else rng.randint(-50, 50))
        for n, k in enumerate(keys)
    ]


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates(request, spark, many_partitions, events, split):
    if split:
        request.getfixturevalue("split_hot_keys")
    df = create_local_df(spark, events, "key int, place int, value int")
    assert (detect_hot_keys(df, "key") is not None) == split
    aggregates = dict(
        a=sum_before("value"),
        b=max_before("value"),
        c=sum_after("value"),
        d=min_after("value"),
    )
    expected = []
    for key, position, value in events:
        preceding = [
            v for k, p, v in events if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in events if k == key and p > position and v is not None
        ]
        reference_aggs = (
            (sum, preceding),
            (max, preceding),
            (sum, following),
            (min, following),
        )
        expected.append(
            (
                key,
                position,
                value,
                *(
                    agg_fn(values) if values else None
                    for agg_fn, values in reference_aggs
                ),
            )
        )
    assert collect_sorted(
        with_running_aggregates(df, "key", ["place"], **aggregates)
    ) == sorted(expected)


@pytest.mark.parametrize("spread", [[], ["place"]])
def test_group_totals(spark, events, spread):
    df = create_local_df(spark, events, "key int, place int, value int")
    result_df = with_group_totals(
        df, ["key"], spread, first=(F.min, "place"), size=(F.sum, F.lit(1))
    )
    positions = {key: [p for k, p, _ in events if k == key] for key, _, _ in events}
    assert collect_sorted(result_df, "place", "first", "size") == [
        (p, positions[k][0], len(positions[k])) for k, p, _ in events
    ]


def test_row_numbers_are_gapless_across_partitions(spark, many_partitions, events):
    df = create_local_df(
        spark,
        [(value, position) for _, position, value in events],
        "value int, place int",
    )
    numbered_df = with_row_numbers(df, "number", ["value", "place"])
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(collect_sorted(df), 1)
    ]


def test_pivot_top_n_breaks_ties_by_lowest_item_and_ranks_nulls_last(spark):
    scores = [(1, item, 5) for item in (9, 4, 7, 2)] + [(2, 1, None), (2, 3, -1)]
    df = create_local_df(spark, scores, "shop int, item int, score int")
    assert collect_sorted(pivot_top_n(df, "shop", "item", "score", 3, "item")) == [
        (1, 2, 4, 7),
        (2, 3, 1, None),
    ]


def counts_by_parity(spark, max_pieces: int) -> MergedTable:
    return MergedTable(
        Layer(spark, None, "test"),
        COUNTS,
        F.col("id") % 2,
        make_aggregator(COUNTS),
        max_pieces,
    )


def test_upsert_rewrites_only_affected_partitions(spark):
    counts = counts_by_parity(spark, max_pieces=1)
    for batch in ([(1, 1), (2, 1), (2, 1)], [(2, 5), (4, 1)]):
        change = counts.upsert(create_local_df(spark, batch, COUNTS.ddl))
        counts.layer.publish(*change)
    assert (
        [part.name for part in change.add]
        == [part.name for part in change.drop]
        == ["0"]
    )
    assert collect_sorted(counts.layer.read(COUNTS)) == [(1, 1), (2, 7), (4, 1)]


def test_deferred_compaction_does_not_change_read_results(spark):
    counts = counts_by_parity(spark, max_pieces=3)
    dropped_part_counts = []
    for total in range(1, 6):
        change = counts.upsert(create_local_df(spark, [(2, 1)], COUNTS.ddl))
        counts.layer.publish(*change)
        dropped_part_counts.append(len(change.drop))
        assert collect_sorted(counts.read()) == [(2, total)]
    assert dropped_part_counts == [0, 0, 0, 3, 0]


def test_append_skips_existing_keys_and_bounds_part_count(spark):
    counts = counts_by_parity(spark, max_pieces=2)
    for new_key in (2, 4, 6, 8):
        counts.layer.publish(
            *counts.append_unseen(
                create_local_df(spark, [(0, 1), (new_key, 1)], COUNTS.ddl)
            )
        )
        assert len(counts.layer.parts()) <= 2
    assert collect_sorted(counts.layer.read(COUNTS)) == [
        (key, 1) for key in (0, 2, 4, 6, 8)
    ]
