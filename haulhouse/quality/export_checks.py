"""Pre-load data quality checks for the wide master export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import money_total
from haulhouse.functions.rows import all_not_null, stack_rows
from haulhouse.functions.sketches import fingerprint
from haulhouse.functions.text import normalize_spelling, strip_numeric_suffix
from haulhouse.operators.constraints import find_duplicate_keys, too_long_condition
from haulhouse.sources import master as m
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.schema import Field, create_local_df
from haulhouse.sources.scratch import materialize

# Lookups used by the loads, as (entity columns, the subset used as the join key).
LOOKUPS = {
    "route": (m.ROUTE, ["origin_city", "destination_city"]),
    "truck_model": ({**m.MODEL, **m.BRAND}, list(m.MODEL)),
    "truck": (m.TRUCK, ["plate"]),
    "package_type": (m.PACKAGE_TYPE, ["name"]),
    "material": (m.MATERIAL, ["code"]),
    "task": ({"name": m.TASK["name"], **m.TASK_ID}, ["name"]),
    "workshop": (m.WORKSHOP, ["email", "address"]),
    "work_order": ({**m.ORDER, **m.PLATE, **m.WORKSHOP_KEY}, ["ordered_at", "plate"]),
}

# String columns that the loads use as join keys.
SPELLING_CHECK_COLUMNS = (
    "camion_patente",
    "marca_camion_marca",
    "modelo_camion",
    "recorrido_ciudad_origen",
    "recorrido_ciudad_destino",
    "paquete_descripcion",
    "taller_mail",
    "tarea_descripcion",
    "material_cod",
)


def check_columns(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Count each column's values that are missing, too long or do not fit the target type, in a single scan.

    A null counts as missing only if another column in its field group is non-null, since most rows leave entire groups
    null. Raises `SchemaMismatch` if the export's column names or types differ from the declared schema.
    """
    fleet = Fleet.open(spark, source)
    fleet.verify(m.MASTER)
    count_exprs = [
        _column_counts(field, group)
        for group in m.FIELD_GROUPS
        for field in group.values()
    ]
    output_columns = (
        "column_name",
        "group_rows",
        "missing_rows",
        "too_long_rows",
        "unfit_rows",
    )
    return fleet.master.select(stack_rows(count_exprs, *output_columns))


def _column_counts(field: Field, group: m.FieldGroup) -> tuple[str, ...]:
    name = field.name
    any_present = " OR ".join(
        f"{group_field.name} IS NOT NULL" for group_field in group.values()
    )
    group_rows = f"count_if({any_present})"
    too_long_rows = (
        f"count_if({too_long_condition(field)})" if field.max_length else "0L"
    )
    # Fuel is the only field whose target type is narrower than its source type.
    lossy_cast_rows = (
        f"count_if(NOT {name} <=> try_cast({name} AS int))"
        if field is m.TRIP["fuel_used"]
        else "0L"
    )
    return (
        f"'{name}'",
        group_rows,
        f"{group_rows} - count({name})",
        too_long_rows,
        lossy_cast_rows,
    )


def check_primary_keys(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Find employee and task IDs that have conflicting attributes and so cannot be used as primary keys.

    `versions` counts distinct attribute sets and `occurrences` counts export rows. `both_roles` flags an ID used by
    both a driver and a mechanic.
    """
    master = Fleet.open(spark, source).master
    key_specs = [
        ("employee", role, role_fields, "employee_id")
        for role, role_fields in m.ROLES.items()
    ]
    key_specs.append(("task", "task", m.TASK, "task_id"))
    version_dfs = [
        m.select_fields(master, group)
        .filter(f"{key} IS NOT NULL")
        .groupBy(*group)
        .count()
        .selectExpr(
            f"'{entity}' AS entity", f"{key} AS key_value", f"'{role}' AS role", "count"
        )
        for entity, role, group, key in key_specs
    ]
    both_roles_expr = f"any(role = '{m.DRIVER_TYPE}') AND any(role = '{m.MECHANIC_TYPE}') AS both_roles"
    return (
        reduce(DataFrame.union, version_dfs)
        .groupBy("entity", "key_value")
        .agg(
            F.count("*").alias("versions"),
            F.sum("count").alias("occurrences"),
            F.expr(both_roles_expr),
        )
        .filter("versions > 1")
    )


def check_lookup_keys(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Count each lookup's join keys that match multiple entities and would cause join fan-out.

    Returns one row per lookup, considering only rows where all of its columns are non-null. `max_versions` is the
    largest fan-out factor of any key.
    """
    master = Fleet.open(spark, source).master
    version_dfs = [_get_version_keys(master, lookup) for lookup in LOOKUPS]
    version_counts = (
        reduce(DataFrame.union, version_dfs)
        .groupBy("lookup", "key")
        .agg(F.count("*").alias("versions"))
    )
    zero_counts = create_local_df(
        spark, [(lookup, 0) for lookup in LOOKUPS], "lookup string, versions bigint"
    )
    return (
        version_counts.drop("key")
        .union(zero_counts)
        .groupBy("lookup")
        .agg(
            F.expr("count_if(versions > 0) AS key_count"),
            F.expr("count_if(versions > 1) AS ambiguous_keys"),
            F.expr("max(versions) AS max_versions"),
        )
    )


def _get_version_keys(master: DataFrame, lookup: str) -> DataFrame:
    group, key_columns = LOOKUPS[lookup]
    versions = m.select_fields(master, group).filter(all_not_null(group)).distinct()
    if group is m.MATERIAL:
        versions = versions.withColumn("name", strip_numeric_suffix("name")).distinct()
    key_casts = ", ".join(f"string({column})" for column in key_columns)
    return versions.selectExpr(f"'{lookup}' AS lookup", f"array({key_casts}) AS key")


def check_repeated_rows(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Count exact duplicate rows by kind, along with the revenue that the package load would double-count.

    Row hashes identify candidate duplicates, so only those rows are shuffled and compared on all 58 columns.
    """
    hashed_df = Fleet.open(spark, source).master.withColumns(
        {"hash": fingerprint(m.MASTER.columns), "kind": m.classify_row()}
    )
    duplicate_hashes = materialize(
        find_duplicate_keys(hashed_df, ["hash"]).select("hash"), "suspected"
    )
    row_counts = (
        hashed_df.join(duplicate_hashes, "hash", "left_semi")
        .groupBy("kind", *m.MASTER.columns)
        .count()
    )
    duplicates = row_counts.selectExpr(
        "kind", "count - 1 AS surplus", "paquete_precio * paquete_cantidad AS revenue"
    )
    return (
        hashed_df.selectExpr("kind", "1 AS counted", "0L AS surplus")
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy("kind")
        .agg(
            F.count("counted").alias("row_count"),
            F.sum("surplus").alias("surplus_rows"),
            (F.max("surplus") + 1).alias("max_copies"),
            money_total(F.expr("sum(revenue * surplus)")).alias("surplus_revenue"),
        )
    )


def check_spelling_variants(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Find lookup values that differ only in case or trailing spaces and would load as separate entities.

    Returns one row per column and normalized value (`folded`) that has multiple spellings. `usual_spelling` is the
    most frequent variant and the suggested replacement for the others.
    """
    spelling_counts = (
        Fleet.open(spark, source)
        .master.unpivot([], list(SPELLING_CHECK_COLUMNS), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("uses"))
    )
    return (
        spelling_counts.groupBy(
            "column_name", normalize_spelling("spelling").alias("folded")
        )
        .agg(
            F.expr("count(*) AS spellings"),
            F.expr("sum(uses) AS row_count"),
            F.expr("min_by(spelling, (-uses, spelling)) AS usual_spelling"),
            F.expr("max(uses) AS usual_rows"),
        )
        .filter("spellings > 1")
    )
