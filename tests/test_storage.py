"""Tests for storage layer publishing, cleanup, and input and scratch file locations."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from haulhouse.analytics.earnings import trip_margin
from haulhouse.sources.fleet import EMPLOYEES, TRIP_PACKAGES, TRIPS, Fleet
from haulhouse.sources.layer import Layer
from haulhouse.sources.schema import Field, table
from haulhouse.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    clear_scratch,
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.compare import to_multiset, collect_sorted

NUMBERS = table("numbers", Field("id", "bigint"))


def test_data_and_metadata_become_visible_atomically_on_publish(spark, tmp_path):
    writer = Layer(spark, tmp_path, "layer")
    part = writer.stage(NUMBERS, spark.range(2))
    assert Layer(spark, tmp_path, "layer").read(NUMBERS).isEmpty()
    assert writer.leftovers() == [writer.folder.path_of(part.directory)]
    writer.publish([part], batch_id=7)
    reader = Layer(spark, tmp_path, "layer")
    assert (collect_sorted(reader.read(NUMBERS)), reader.marks, reader.leftovers()) == (
        [(0,), (1,)],
        {"batch_id": 7},
        [],
    )


def test_previous_snapshot_remains_readable_after_replace(spark, tmp_path):
    layer = Layer(spark, tmp_path, "layer")
    previous_df = layer.replace(NUMBERS, spark.range(1))
    assert (layer.replace(NUMBERS, spark.range(3)).count(), previous_df.count()) == (
        3,
        1,
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Layer(spark, tmp_path, "layer")
    second_writer = Layer(spark, tmp_path, "layer")
    first_writer.publish(winner="first")
    with pytest.raises(FileExistsError):
        second_writer.publish(winner="second")
    assert Layer(spark, tmp_path, "layer").marks == {"winner": "first"}


def test_writer_deletes_own_replaced_parts_but_not_those_from_previous_runs(
    spark, tmp_path
):
    Layer(spark, tmp_path, "layer").replace(NUMBERS, spark.range(1))
    writer = Layer(spark, tmp_path, "layer", grace_seconds=0)
    [previous_run_part] = writer.parts()
    for row_count in (2, 3):
        writer.replace(NUMBERS, spark.range(row_count))
    writer.discard([previous_run_part])
    assert writer.leftovers() == [writer.folder.path_of(previous_run_part.directory)]
    assert Layer(spark, tmp_path, "layer").read(NUMBERS).count() == 3


def test_dropped_partition_is_orphaned_while_siblings_remain_active(spark, tmp_path):
    layer = Layer(spark, tmp_path, "layer")
    numbers_df = spark.range(2)
    even_part, odd_part = layer.stage_by(NUMBERS, numbers_df, numbers_df.id % 2)
    layer.publish([even_part, odd_part])
    layer.publish(drop=[odd_part])
    assert layer.leftovers() == [layer.folder.path_of(odd_part.directory)]


def test_scratch_uses_session_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    (tmp_path / "someone-elses").touch()
    [scratch_file] = materialize(session.range(1, numPartitions=1), "test").inputFiles()
    assert str(tmp_path) in scratch_file
    clear_scratch(session)
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "someone-elses")]


def test_release_deletes_only_given_scratch_copy(spark, tmp_path):
    spark.range(1, numPartitions=1).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    released_df = materialize(source_df, "test")
    retained_df = materialize(source_df, "test")
    [scratch_file] = released_df.inputFiles()
    release(released_df, released_df, source_df, retained_df.select("id"))
    assert (
        not Path(scratch_file.removeprefix("file:")).exists()
        and source_df.count() == retained_df.count() == 1
    )


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    def create_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1, numPartitions=1), "test")
            .inputFiles()[0]
            .removeprefix("file:")
        )

    files = [create_scratch_file()]
    with pytest.raises(ConnectionError), scratch_scope():
        files.append(create_scratch_file())
        raise ConnectionError
    assert [file.exists() for file in (*files, create_scratch_file())] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir_on_first_use(master):
    mock_context = SimpleNamespace(
        master=master, applicationId="other", getCheckpointDir=lambda: None
    )
    mock_session = SimpleNamespace(conf={}, sparkContext=mock_context)
    clear_scratch(mock_session)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_session)


def test_inputs_can_be_read_from_catalog(spark, odd_tables):
    for table_def in (TRIPS, TRIP_PACKAGES, EMPLOYEES):
        Fleet.open(spark, odd_tables).read(table_def).createOrReplaceGlobalTempView(
            table_def.name
        )
    assert to_multiset(
        trip_margin(spark, Fleet.from_catalog(spark, "global_temp"))
    ) == to_multiset(trip_margin(spark, odd_tables))
