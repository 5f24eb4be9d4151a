"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulhouse.sources.files import WRITE_OPTIONS, Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# This process's scratch directories, keyed by Spark application id and checkpoint directory.
_scratch_dirs: dict[tuple[str, str], tuple[Folder, str]] = {}
# The storage location of each DataFrame returned by `materialize`.
_materialized_locations: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    WeakKeyDictionary()
)
# The locations allocated so far in this thread's innermost `scratch_scope`.
_scoped_locations: ContextVar[list[tuple[Folder, str]]] = ContextVar("scoped")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="haulhouse-"))
    return context.getCheckpointDir()


def _get_scratch_dir(spark: SparkSession) -> tuple[Folder, str]:
    app_id, path = cache_key = spark.sparkContext.applicationId, get_checkpoint_dir(
        spark
    )
    if cache_key not in _scratch_dirs:
        folder = Folder(spark, path)
        _scratch_dirs.setdefault(
            cache_key, (folder, folder.fresh_name(f"haulhouse-{app_id}-"))
        )
    return _scratch_dirs[cache_key]


def _new_scratch_location(spark: SparkSession, prefix: str) -> tuple[Folder, str]:
    folder, scratch_dir = _get_scratch_dir(spark)
    location = folder, f"{scratch_dir}/{prefix}-{uuid4().hex}"
    _scoped_locations.get([]).append(location)
    return location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate results this thread created within the scope, even after a failure."""
    locations = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for folder, name in locations:
            folder.remove_own(name, with_empty_parent=False)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    folder, name = _new_scratch_location(spark, prefix)
    return folder.path_of(name)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's intermediate results. DataFrames returned earlier must not be used afterwards."""
    for (app_id, _), (folder, scratch_dir) in _scratch_dirs.items():
        if app_id == spark.sparkContext.applicationId:
            folder.remove_own(scratch_dir)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute `rows` once by writing them to scratch storage and reading them back.

    Besides truncating the lineage, a Parquet copy gives later steps column pruning and accurate size statistics
    for join planning, neither of which a plain checkpoint offers.
    """
    folder, name = _new_scratch_location(rows.sparkSession, prefix)
    rows.write.options(**WRITE_OPTIONS).parquet(folder.path_of(name))
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        folder.path_of(name)
    )
    _materialized_locations[materialized_df] = folder, name
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_locations:
            folder, name = _materialized_locations.pop(df)
            folder.remove_own(name, with_empty_parent=False)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return aggregate metrics observed over all rows during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, prefix), observation.get
