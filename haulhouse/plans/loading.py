"""Load orchestration: each load is staged, validated and then published together with its audit row."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from haulhouse.operators.constraints import flag_invalid_fields, count_key_violations
from haulhouse.operators.quarantine import StagedSplit, stage_with_quarantine
from haulhouse.sources.fleet import Fleet
from haulhouse.sources.layer import Layer
from haulhouse.sources.schema import Field, Table, create_local_df, table

log = logging.getLogger(__name__)

AUDIT = table(
    "load_audit",
    Field("load_name", "string"),
    Field("row_count", "bigint"),
    Field("rejected_count", "bigint"),
    Field("attempt", "int"),
    format="json",
)


class LoadError(RuntimeError):
    """Raised when a load cannot be published. Holds the load name and the violated rule."""

    def __init__(self, load_name: str, rule: str) -> None:
        super().__init__(f"Load {load_name} failed: {rule}")
        self.load_name = load_name
        self.rule = rule


@dataclass(frozen=True)
class Load:
    """A step that builds rows for one table from the inputs in `reads`, after the loads in `needs` are published."""

    name: str
    table: Table
    rows: Callable[..., DataFrame]
    needs: tuple[str, ...] = ()
    reads: tuple[Table, ...] = ()
    verify_keys: bool = False
    partition_by: tuple[str, ...] = ()


def begin_run(
    layer: Layer,
    fleet: Fleet,
    loads: Sequence[Load],
    requested_names: Iterable[str],
    rerun_names: Collection[str],
    **options: object,
) -> list[Load]:
    """Unpublish stale loads and return the loads that must run to complete `requested_names`.

    `loads` must be in dependency order. A load is stale if it is in `rerun_names`, its input has changed, or it depends
    on a stale load and so references old ids. If `options` differ from the previous run, all loads are stale.
    If `rerun_names` is empty, the run counts as another attempt of the previous one.
    """
    required_loads = _with_prerequisites(loads, requested_names)
    # Fingerprinting opens each input, so an invalid path fails before any existing tables are unpublished.
    fingerprints = {
        source.name: fleet.stamp(source)
        for source in {table for load in required_loads for table in load.reads}
    }
    prev_fingerprints = layer.marks.get("inputs", {})
    changed_inputs = {
        name
        for name, fingerprint in fingerprints.items()
        if fingerprint != prev_fingerprints.get(name)
    }
    stale_names = set(
        rerun_names if options == layer.marks.get("options") else get_load_names(loads)
    )
    for load in loads:
        if stale_names.intersection(load.needs) or changed_inputs.intersection(
            source.name for source in load.reads
        ):
            stale_names.add(load.name)
    pending_loads = [
        load
        for load in required_loads
        if load.name not in get_finished_loads(layer) - stale_names
    ]
    if pending_loads:
        attempt = 1 if rerun_names else layer.marks.get("attempt", 0) + 1
        stale_parts = [part for part in layer.parts() if part.name in stale_names]
        load_to_table = {load.name: load.table.name for load in loads}
        layer.publish(
            drop=stale_parts,
            inputs=prev_fingerprints | fingerprints,
            attempt=attempt,
            options=options,
            loads=load_to_table,
        )
    return pending_loads


def _with_prerequisites(loads: Sequence[Load], names: Iterable[str]) -> list[Load]:
    required_names = set(names)
    if unknown := required_names.difference(get_load_names(loads)):
        raise ValueError(f"Unknown loads: {', '.join(sorted(unknown))}")
    for load in reversed(loads):
        if load.name in required_names:
            required_names.update(load.needs)
    return [load for load in loads if load.name in required_names]


def get_load_names(loads: Iterable[Load]) -> list[str]:
    return [load.name for load in loads]


def get_finished_loads(layer: Layer) -> set[str]:
    return {part.name for part in layer.parts(AUDIT)}


def build_audit_report(layer: Layer) -> DataFrame:
    """Return finished loads sorted by name, even after a failure. With one row per load, one partition is enough."""
    return layer.read(AUDIT).coalesce(1).sortWithinPartitions("load_name")


def get_load_statuses(
    layers: Sequence[Layer], loads: Sequence[Load], failed_load: str | None
) -> DataFrame:
    """Return each load's `position`, `status` (done, failed or skipped) and, if done, `row_count`."""
    statuses = {failed_load: "failed"} | {
        name: "done" for layer in layers for name in get_finished_loads(layer)
    }
    status_rows = [
        (load.name, position, statuses.get(load.name, "skipped"))
        for position, load in enumerate(loads, 1)
    ]
    audit_df = reduce(DataFrame.union, (layer.read(AUDIT) for layer in layers))
    return (
        create_local_df(
            layers[0].spark,
            status_rows,
            "load_name string, position int, status string",
        )
        .join(audit_df.select("load_name", "row_count"), "load_name", "left")
        .orderBy("position")
    )


def run_and_get_failed_load(run_job: Callable[[], object]) -> str | None:
    """Run a strict job. If a load fails validation, log the error and return the load's name. Other errors propagate."""
    try:
        run_job()
    except LoadError as error:
        if error.__cause__:
            raise
        log.error("%s", error)
        return error.load_name
    return None


def run_loads(
    layer: Layer,
    loads: Sequence[Load],
    build_df: Callable[[Load], DataFrame],
    strict: bool,
) -> None:
    """Run loads concurrently as their dependencies allow, and raise the `LoadError` of the first that fails.

    Invalid rows are quarantined. In `strict` mode they fail their load instead, and the loads listed after it
    are not published either. The error is also recorded in the layer's metadata under `failure`.
    """
    futures: dict[str, Future] = {}

    def run_load(
        load: Load, dependencies: list[Future], preceding_futures: list[Future]
    ) -> None:
        for dependency in dependencies:
            dependency.result()
        staged = _stage_and_check(layer, load, build_df, strict)
        if failure := _first_failure(preceding_futures):
            layer.discard(staged.parts)
            raise failure
        _publish_with_audit(layer, load, staged)

    with ThreadPoolExecutor(max(len(loads), 1)) as pool:
        for load in loads:
            dependencies = [futures[name] for name in load.needs if name in futures]
            preceding_futures = list(futures.values()) if strict else []
            futures[load.name] = pool.submit(
                inheritable_thread_target(layer.spark)(run_load),
                load,
                dependencies,
                preceding_futures,
            )
    failure = _first_failure(futures.values())
    if failure or layer.marks.get("failure"):
        layer.publish(failure=failure and str(failure))
    if failure:
        raise failure


def _first_failure(futures: Iterable[Future]) -> BaseException | None:
    return next(filter(None, (future.exception() for future in futures)), None)


def _stage_and_check(
    layer: Layer, load: Load, build_df: Callable[[Load], DataFrame], strict: bool
) -> StagedSplit:
    try:
        flagged_df = flag_invalid_fields(build_df(load), load.table.fields)
        staged = stage_with_quarantine(
            layer, load.name, load.table, flagged_df, strict, load.partition_by
        )
        failure_reason = staged.first_reason if strict else None
        if load.verify_keys and not failure_reason:
            violation_counts = count_key_violations(
                layer.read(load.table, staged.accepted), load.table, layer.read
            )
            failure_reason = "; ".join(
                rule for rule, row_count in violation_counts.collect() if row_count
            )
    except Exception as error:
        raise LoadError(load.name, str(error).partition("\n")[0]) from error
    if failure_reason:
        layer.discard(staged.parts)
        raise LoadError(load.name, failure_reason)
    return staged


def _publish_with_audit(layer: Layer, load: Load, staged: StagedSplit) -> None:
    audit_row = (
        load.name,
        staged.row_count,
        staged.rejected_count,
        layer.marks.get("attempt", 1),
    )
    layer.publish(
        [
            *staged.parts,
            layer.stage_record(AUDIT, load.name, dict(zip(AUDIT.columns, audit_row))),
        ]
    )
    log.info("Load %s wrote %d rows and rejected %d on attempt %d", *audit_row)
