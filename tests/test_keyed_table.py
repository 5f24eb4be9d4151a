"""Test that KeyedTable follows dictionary semantics and rewrites only the buckets that change."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from haulhouse.operators.keyed_table import MIN_BUCKETS, KeyedTable
from haulhouse.operators.merging import StagedChange, make_aggregator
from haulhouse.plans.star.tables import FACT_TRIP
from haulhouse.plans.updates.revenue import update_trip_revenue
from haulhouse.plans.updates.upserts import upsert_employees
from haulhouse.sources.fleet import EMPLOYEES
from haulhouse.sources.layer import Layer
from haulhouse.sources.schema import Field, create_local_df, optional, table
from tests.builders import make_trip_row, write_tables
from tests.compare import to_multiset, collect_sorted

STOCK = table(
    "stock",
    optional("shop", "string"),
    Field("item", "bigint"),
    optional("amount", "bigint"),
    optional("note", "string"),
    key_width=2,
)
COUNTS = table("counts", Field("id", "bigint"), Field("amount", "bigint"))


def publish_and_count_buckets(
    change: StagedChange, target: KeyedTable
) -> tuple[int, int]:
    """Publish a staged change and return the numbers of buckets written and replaced."""
    target.layer.publish(*change)
    return tuple(
        sum(part.table == target.table.name for part in parts) for parts in change
    )


def test_updates_and_upserts_match_reference_dict(spark, tmp_path):
    rng, expected = Random(3), {}
    for is_upsert in (True, False, True):
        stock = KeyedTable(Layer(spark, tmp_path, "layer"), STOCK, rows_per_bucket=10)
        keys = [
            (rng.choice(["a", "A", "", None]), rng.randrange(30)) for _ in range(70)
        ]
        rows = [(*key, rng.randrange(3), f"note {rng.randrange(2)}") for key in keys]
        source_df = create_local_df(
            spark, rows, "shop string, item int, amount int, note string"
        )
        stock.layer.publish(
            *(
                stock.upsert(source_df)
                if is_upsert
                else stock.update_from(source_df.drop("note"))
            )
        )

        before = dict(expected)
        for shop, item, amount, note in sorted(rows, key=lambda row: row[2:]):
            if is_upsert or (shop, item) in expected:
                expected[shop, item] = amount, (
                    note if is_upsert else expected[shop, item][1]
                )
        actions = {
            key: "unchanged" if before.get(key) == values else "updated"
            for key, values in expected.items()
        }
        actions |= dict.fromkeys(expected.keys() - before.keys(), "inserted")
        assert to_multiset(stock.read_with_actions()) == {
            (*key, *values, actions[key]): 1 for key, values in expected.items()
        }


def test_only_buckets_with_changed_rows_are_rewritten(spark, tmp_path):
    counts = KeyedTable(Layer(spark, tmp_path, "layer"), COUNTS)
    initial_df = spark.range(800).withColumn("amount", F.lit(1))
    assert publish_and_count_buckets(counts.load(initial_df), counts) == (
        MIN_BUCKETS,
        0,
    )
    assert publish_and_count_buckets(counts.upsert(initial_df), counts) == (0, 0)
    change = counts.update_from(
        initial_df.withColumn("amount", F.expr("IF(id = 5, NULL, 1)"))
    )
    assert counts.read().filter("amount IS NULL").isEmpty()
    assert (
        publish_and_count_buckets(change, counts) == (1, 1)
        and counts.layer.read(COUNTS, change.add).count() < 60
    )
    assert collect_sorted(counts.read().groupBy("amount").count()) == [
        (None, 1),
        (1, 799),
    ]


def test_appended_keys_split_last_bucket_without_rewriting_others(spark, tmp_path):
    counts = KeyedTable(
        Layer(spark, tmp_path, "layer"),
        COUNTS,
        address=F.col("id"),
        rows_per_bucket=100,
    )

    def increment_counts(*keys: int) -> tuple[int, int]:
        increments_df = create_local_df(spark, [(key, 1) for key in keys], COUNTS.ddl)
        return publish_and_count_buckets(
            counts.accumulate(increments_df, make_aggregator(COUNTS)), counts
        )

    increment_counts(-(2**63), *range(-20, 20))
    written, replaced = increment_counts(19, 19, *range(20, 2000), 2**63 - 1)
    assert replaced == 1 and 10 < written < 40
    assert increment_counts() == (0, 0)
    rows_per_file_df = counts.read().groupBy(F.input_file_name()).count()
    assert rows_per_file_df.agg(F.sum("count"), F.max("count") < 300).first() == (
        2022,
        True,
    )
    assert collect_sorted(counts.read().filter("amount > 1")) == [(19, 3)]


def test_sync_mirrors_source_and_records_changes(spark, tmp_path):
    stock = KeyedTable(Layer(spark, tmp_path, "layer"), STOCK)
    unchanged = [("a", item, 1, None) for item in range(200)]
    before = [(None, 1, 1, "goes"), (None, 2, 1, "old")]
    after = [(None, 2, None, "new"), ("", 1, 1, "comes")]
    publish_and_count_buckets(
        stock.load(create_local_df(spark, unchanged + before, STOCK.ddl)), stock
    )
    assert (
        max(
            publish_and_count_buckets(
                stock.sync(create_local_df(spark, unchanged + 2 * after, STOCK.ddl)),
                stock,
            )
        )
        <= 3
    )
    assert to_multiset(stock.read()) == dict.fromkeys(unchanged + after, 1)
    assert collect_sorted(stock.read_changes()) == [
        (*before[0], "deleted"),
        (*after[0], "updated"),
        (*after[1], "inserted"),
    ]
    assert publish_and_count_buckets(
        stock.sync(create_local_df(spark, [], STOCK.ddl)), stock
    ) == (0, MIN_BUCKETS)
    assert stock.read().isEmpty()


def test_delete_drops_empty_buckets_and_allows_reinserting_keys(spark, tmp_path):
    counts = KeyedTable(Layer(spark, tmp_path, "layer"), COUNTS, address=F.col("id"))
    initial_df = spark.range(160).withColumn("amount", F.lit(1))
    publish_and_count_buckets(counts.load(initial_df), counts)
    written, replaced = publish_and_count_buckets(
        counts.delete(spark.range(45, 85).union(spark.range(999, 1000))), counts
    )
    assert written == 2 < replaced < 7
    publish_and_count_buckets(
        counts.upsert(spark.range(40, 90, 5).withColumn("amount", F.lit(2))), counts
    )
    expected = dict.fromkeys([*range(45), *range(85, 160)], 1) | dict.fromkeys(
        range(40, 90, 5), 2
    )
    assert collect_sorted(counts.read()) == sorted(expected.items())


def test_rejects_operations_that_could_duplicate_rows(spark, tmp_path):
    layer = Layer(spark, tmp_path, "layer")
    df = create_local_df(spark, [(1, 1)], COUNTS.ddl)
    with pytest.raises(ValueError, match="primary key of counts cannot be updated"):
        KeyedTable(layer, COUNTS, key=["amount"]).update_from(df)
    layer.replace(COUNTS, df)
    with pytest.raises(ValueError, match="not stored in buckets"):
        KeyedTable(layer, COUNTS).upsert(df)


def test_one_changed_employee_rewrites_one_bucket(spark, tmp_path):
    def upsert_and_get_buckets(rate: int) -> set:
        source = write_tables(
            tmp_path / "in",
            employees=[{}] * 100,
            fleet_master=[make_trip_row(driver=(1, 1990, rate))],
        )
        assert collect_sorted(
            upsert_employees(spark, source, tmp_path).filter("action = 'updated'"),
            "hourly_rate",
        ) == [(rate,)]
        return set(Layer(spark, tmp_path, "upserted_employees").parts(EMPLOYEES))

    before = upsert_and_get_buckets(100)
    after = upsert_and_get_buckets(200)
    assert len(before) == len(after) == MIN_BUCKETS and len(before - after) == 1
