"""Select the latest version of each entity from dated records and merge it into a table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.constraints import REASON, flag_invalid_fields
from haulhouse.sources.schema import Field

DATED_AT = "dated_at"
ACTION = "action"


def distinct_versions(records_df: DataFrame) -> DataFrame:
    """Deduplicate records by value, keeping the latest `dated_at`. Undated records form a separate version."""
    value_cols = [column for column in records_df.columns if column != DATED_AT]
    is_undated = F.col(DATED_AT).isNull().alias("_undated")
    return (
        records_df.groupBy(*value_cols, is_undated)
        .agg(F.max(DATED_AT).alias(DATED_AT))
        .drop("_undated")
    )


def latest_versions(
    versions_df: DataFrame, key: Sequence[str], rules: Iterable[Field]
) -> DataFrame:
    """Return the latest valid version of each key, plus all versions with a rejection `reason`.

    Ties are broken by the greatest values, compared in column order.
    """
    version = F.struct(
        DATED_AT,
        *(column for column in versions_df.columns if column not in (DATED_AT, REASON)),
    )
    rejected_version = F.when(F.col(REASON).isNotNull(), version)
    groups = flag_invalid_fields(versions_df, rules).groupBy(
        *key, REASON, rejected_version
    )
    return groups.agg(F.max(version).alias("latest")).select("latest.*", REASON)


def with_composite_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the key columns as a `_key` struct, for use as a null-safe join key."""
    return df.withColumn("_key", F.struct(*key))


def update_from(
    target: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update target rows that match on `key` with the columns present in `incoming`.

    `incoming` must have one row per key. Adds an `action` column marking each row 'updated' or 'unchanged'.
    """
    updates_df = with_composite_key(incoming, key).select(
        "_key", F.struct(*incoming.columns).alias("_new")
    )
    select_exprs = [
        f"IF(_new IS NULL, {c}, _new.{c}) AS {c}" if c in incoming.columns else c
        for c in target.columns
    ]
    action_expr = f"IF(_new <> struct({', '.join(incoming.columns)}), 'updated', 'unchanged') AS {ACTION}"
    return (
        with_composite_key(target, key)
        .join(updates_df, "_key", "left")
        .selectExpr(*select_exprs, action_expr)
    )


def upsert(target: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply `update_from` and append rows with new keys, marked 'inserted'.

    Avoids a single full outer join, which could neither broadcast a small batch nor split a skewed key.
    """
    existing_keys_df = with_composite_key(target.select(*key).distinct(), key)
    inserted_df = (
        with_composite_key(incoming, key)
        .join(existing_keys_df, "_key", "left_anti")
        .withColumn(ACTION, F.lit("inserted"))
    )
    return update_from(target, incoming, key).unionByName(
        inserted_df.drop("_key"), allowMissingColumns=True
    )


def deletions(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], matched: bool
) -> DataFrame:
    """Return target rows whose key is in `incoming` (or absent from it, if `matched` is false), marked 'deleted'."""
    keys_df = with_composite_key(incoming, key).select("_key")
    deleted_df = with_composite_key(target, key).join(
        keys_df, "_key", "left_semi" if matched else "left_anti"
    )
    return deleted_df.drop("_key").withColumn(ACTION, F.lit("deleted"))
