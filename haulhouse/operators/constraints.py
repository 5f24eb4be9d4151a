"""Primary key, foreign key, null, length and type constraints, validated in Spark as Parquet does not enforce them.

The `flag_*` functions validate rows before a write. Each sets the `reason` column on rows that violate its rule,
unless an earlier rule already set it. The `find_*` and `count_*` functions audit existing tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.rows import stack_rows
from haulhouse.operators.skew import with_group_totals
from haulhouse.sources.schema import Field, Table

REASON = "reason"


def too_long_condition(field: Field) -> str:
    """Return a SQL predicate for over-length text. Byte length is checked first, as counting characters is O(n)."""
    return f"octet_length({field.name}) > {field.max_length} AND length({field.name}) > {field.max_length}"


def field_rules(df: DataFrame, fields: Iterable[Field]) -> dict[str, str]:
    """Map each violation message to the SQL predicate that detects it, for the fields present in `df`."""
    dtypes = dict(df.dtypes)
    rules = {}
    for field in fields:
        name = field.name
        if name not in dtypes:
            continue
        if field.required:
            rules[f"{name} is missing"] = f"{name} IS NULL"
        if field.max_length:
            rules[f"{name} is over {field.max_length} characters"] = too_long_condition(
                field
            )
        if dtypes[name] != field.type:
            cast_fails = (
                f"{name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL"
            )
            rules[f"{name} does not fit {field.type}"] = cast_fails
    return rules


def flag_rows(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn(
        REASON, F.coalesce(REASON, reason) if REASON in df.columns else reason
    )


def accepted(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col(REASON).isNull()).drop(REASON)


def flag_invalid_fields(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Flag missing required values, over-length text and values that cannot be cast to their declared type."""
    cases = " ".join(
        f"WHEN {predicate} THEN '{rule}'"
        for rule, predicate in field_rules(df, fields).items()
    )
    return flag_rows(
        df, F.expr(f"CASE {cases} END" if cases else "CAST(NULL AS string)")
    )


def flag_orphans(df: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """Flag non-null values of `column` missing from `parent_ids`, which must be a single column of unique IDs."""
    joined = df.join(
        parent_ids.toDF("_parent"), F.col(column) == F.col("_parent"), "left"
    )
    is_orphan = F.col(column).isNotNull() & F.col("_parent").isNull()
    return flag_rows(joined, F.when(is_orphan, f"{column} has no parent")).drop(
        "_parent"
    )


def flag_duplicate_keys(flagged: DataFrame, key: str) -> DataFrame:
    """Flag all otherwise valid rows that share a non-null `key`, including the first occurrence."""
    is_valid = F.col(REASON).isNull().cast("int")
    counted = with_group_totals(
        flagged, [key], flagged.columns, _claims=(F.sum, is_valid)
    )
    return flag_rows(
        counted, F.when(F.col("_claims") > 1, f"{key} is not unique")
    ).drop("_claims")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with their `row_count`."""
    return df.groupBy(*key).agg(F.count("*").alias("row_count")).filter("row_count > 1")


def find_orphans(df: DataFrame, fk: Field, parent: DataFrame) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in `parent`."""
    parent_ids = parent.select(F.col(fk.parent.id_column).alias(fk.name))
    return df.filter(F.col(fk.name).isNotNull()).join(parent_ids, fk.name, "left_anti")


def count_key_violations(
    df: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Count primary and foreign key violations, returning one (`rule`, `row_count`) row per constraint."""
    pk_violations = find_duplicate_keys(df, table.key).selectExpr(
        f"'{', '.join(table.key)} is not unique' AS rule",
        "coalesce(sum(row_count), 0) AS row_count",
    )
    if not table.links:
        return pk_violations
    # Pre-aggregate the foreign key values, then union and group them with the parent IDs to avoid a skewed join.
    columns = [fk.name for fk in table.links]
    key_counts = df.groupingSets([[column] for column in columns], *columns).agg(
        F.count("*").alias("uses")
    )
    for fk in table.links:
        parent_ids = read_table(fk.parent).selectExpr(
            f"{fk.parent.id_column} AS {fk.name}", "true AS known"
        )
        key_counts = key_counts.unionByName(parent_ids, allowMissingColumns=True)
    orphan_counts = key_counts.groupBy(columns).agg(
        F.expr("IF(count(known) = 0, sum(uses), 0) AS uses")
    )
    count_exprs = {
        f"{column} has no parent": f"coalesce(sum(IF({column} IS NULL, 0, uses)), 0)"
        for column in columns
    }
    return pk_violations.union(_unpivot_rule_counts(orphan_counts, count_exprs))


def count_rule_violations(
    table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return each `rule` declared on a table, with the number of violating rows as `row_count`."""
    df = read_table(table)
    count_exprs = {
        rule: f"count_if({predicate})"
        for rule, predicate in field_rules(df, table.fields).items()
    }
    violations = count_key_violations(df, table, read_table).union(
        _unpivot_rule_counts(df, count_exprs)
    )
    return violations.selectExpr(
        f"'{table.name}' AS table_name", "rule", "row_count", "row_count = 0 AS passed"
    )


def _unpivot_rule_counts(df: DataFrame, count_exprs: dict[str, str]) -> DataFrame:
    return df.select(
        stack_rows(
            [(f"'{rule}'", expr) for rule, expr in count_exprs.items()],
            "rule",
            "row_count",
        )
    )
