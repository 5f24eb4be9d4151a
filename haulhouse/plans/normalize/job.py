"""Entry points for the normalisation job."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from haulhouse.operators.constraints import REASON, flag_invalid_fields
from haulhouse.operators.numbering import with_row_numbers, with_unique_ids
from haulhouse.plans.loading import (
    Load,
    build_audit_report,
    begin_run,
    run_and_get_failed_load,
    get_finished_loads,
    get_load_statuses,
    get_load_names,
    run_loads,
)
from haulhouse.plans.normalize.loads import LOADS, LoadInputs
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.master import MASTER
from haulhouse.sources.schema import Table

NORMALIZED = "normalized"


def normalize(
    fleet: Fleet,
    layer: Layer,
    only: Sequence[str] | None = None,
    strict: bool = False,
    resume: bool = False,
    gapless_ids: bool = False,
    ignore_padding: bool = False,
    share_scans: bool = False,
) -> Layer:
    """Load the export into the layer's tables, starting each load as soon as its dependencies are published.

    only: rerun just these loads. Missing dependencies are run too, and downstream tables that reference their old
        ids are unpublished.
    strict: raise a `LoadError` at the first load with an invalid row, instead of quarantining the row.
    resume: keep the loads that a previous run finished, instead of rerunning them.
    gapless_ids: assign consecutive ids 1, 2, 3, ... ordered by each table's values, so identical exports produce
        identical ids. This costs a sort and a second write of each table.
    ignore_padding: ignore trailing spaces in all lookups and deduplication, and trim them from stored strings.
        Case, accents, leading spaces and other whitespace remain significant.
    share_scans: read related reference tables in one scan of the export, which is worthwhile if all loads run. The
        tables hold the same rows, but ids that are not gapless may be assigned in a different order.

    Tables from two exports are never mixed: if the export, `strict`, `gapless_ids` or `ignore_padding` has changed,
    all existing tables are unpublished.
    """
    fleet.verify(MASTER)
    requested_names = get_load_names(LOADS) if only is None else only
    options = dict(
        strict=strict, gapless_ids=gapless_ids, ignore_padding=ignore_padding
    )
    pending_loads = begin_run(
        layer,
        fleet,
        LOADS,
        requested_names,
        [] if resume else requested_names,
        **options,
    )
    inputs = LoadInputs(fleet.master, layer, strict, ignore_padding, share_scans)

    def build_df(load: Load) -> DataFrame:
        return _with_ids(load.rows(inputs), load.table, gapless_ids)

    with closing(inputs):
        run_loads(layer, pending_loads, build_df, strict)
    return layer


def is_normalized(fleet: Fleet, layer: Layer, **options: bool) -> bool:
    """Return whether the layer holds all normalised tables for this export and these options."""
    matches_last_run = layer.marks.get("options") == options and layer.marks[
        "inputs"
    ] == {MASTER.name: fleet.stamp(MASTER)}
    return matches_last_run and get_finished_loads(layer).issuperset(
        get_load_names(LOADS)
    )


def _with_ids(df: DataFrame, table: Table, gapless: bool) -> DataFrame:
    """Add surrogate keys, unless the table uses a natural key (staff number or task code) as its id."""
    if table.id_column in df.columns:
        return df
    if not gapless:
        return with_unique_ids(df, table.id_column)
    valid_first_order = [REASON, *table.columns[1:]]
    return with_row_numbers(
        flag_invalid_fields(df, table.fields), table.id_column, valid_first_order
    )


def normalize_master(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    strict: bool = False,
    gapless_ids: bool = False,
    ignore_padding: bool = False,
) -> DataFrame:
    """Normalise the export into 17 tables, overwriting existing ones, and return each load's row count.

    Rows with a missing or over-long value, a value that doesn't fit its type, a conflicting key or an unknown parent
    are quarantined with the reason, and the run continues. See `normalize` for the options.
    """
    layer = Layer(spark, warehouse_dir, NORMALIZED)
    normalize(
        Fleet.open(spark, source),
        layer,
        strict=strict,
        gapless_ids=gapless_ids,
        ignore_padding=ignore_padding,
    )
    return build_audit_report(layer).select("load_name", "row_count")


def normalize_padded_text(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Normalise an export with padded strings, so trailing spaces don't cause duplicate entities or failed lookups.

    Equivalent to `normalize_master` with `ignore_padding`: records for plates "AB1" and "AB1 " map to the same truck.
    """
    return normalize_master(spark, source, warehouse_dir, ignore_padding=True)


def resume_normalization(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir,
    strict: bool | None = None,
    gapless_ids: bool | None = None,
    ignore_padding: bool | None = None,
) -> DataFrame:
    """Resume an interrupted normalisation and return each load's row count and the attempt that wrote it.

    Finished tables keep their files and ids. Partial output from unfinished loads was never published. Options default
    to those of the interrupted run; passing different values restarts it from scratch.
    """
    layer = Layer(spark, warehouse_dir, NORMALIZED)
    options = dict(
        strict=strict, gapless_ids=gapless_ids, ignore_padding=ignore_padding
    )
    overrides = {name: value for name, value in options.items() if value is not None}
    normalize(
        Fleet.open(spark, source),
        layer,
        resume=True,
        **layer.marks.get("options", {}) | overrides,
    )
    return build_audit_report(layer).select("load_name", "row_count", "attempt")


def normalize_master_strict(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Normalise up to the first load that fails validation, and report every load as done, failed or skipped.

    The violation is logged as an error and makes the CLI command fail. `normalize(..., strict=True)` raises it instead.
    """
    layer = Layer(spark, warehouse_dir, NORMALIZED)
    return get_load_statuses(
        [layer],
        LOADS,
        run_and_get_failed_load(
            lambda: normalize(Fleet.open(spark, source), layer, strict=True)
        ),
    )
