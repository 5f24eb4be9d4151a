"""Exactly-once micro-batch writes to a storage layer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulhouse.operators.merging import StagedChange
from haulhouse.sources.files import Folder
from haulhouse.sources.fleet import DataDir, table_path
from haulhouse.sources.layer import Layer
from haulhouse.sources.schema import Table

# Process a large backlog in batches of this size to limit the work lost on interruption.
MAX_BATCH_BYTES = 512 * 2**30


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and compaction options for a stream.

    every: the trigger interval, such as "5 minutes". If unset, the stream stops after processing the available files.
    files_per_batch: the maximum number of files per micro-batch.
    max_pieces: see `MergedTable`. Applies to streams partitioned by period; upserting streams store each key once.
    """

    every: str | None = None
    files_per_batch: int | None = None
    max_pieces: int = 16


AVAILABLE_NOW = Pace()


def read_table_stream(
    spark: SparkSession, data_dir: DataDir, table: Table, options: Pace
) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` as a file stream with the table's declared schema."""
    limit = (
        {"maxFilesPerTrigger": options.files_per_batch}
        if options.files_per_batch
        else {}
    )
    reader = spark.readStream.schema(table.ddl).options(
        **(limit or {"maxBytesPerTrigger": MAX_BATCH_BYTES})
    )
    # By default Spark ignores late files whose timestamp is more than a week older than the newest file's.
    reader = reader.option("maxFileAge", "36500d")
    folder, _, name = table_path(data_dir, table).rpartition("/")
    # The file source requires a directory or a glob, so a single file must be passed as a glob pattern.
    return reader.parquet(
        f"{folder}/{{{name}}}"
        if Folder(spark, folder).has_file(name)
        else f"{folder}/{name}"
    )


def run_stream(
    stream_df: DataFrame,
    layer: Layer,
    stage_batch: Callable[[DataFrame], StagedChange],
    options: Pace,
) -> None:
    """Run the stream, publishing the change that `stage_batch` returns for each micro-batch.

    Spark replays the last batch if it stopped before committing it. The batch id is published atomically with its
    rows, so replays are detected and skipped. The checkpoint is stored in the layer to keep offsets and data in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > layer.marks.get("batch_id", -1):
            layer.publish(*stage_batch(batch_df), batch_id=batch_id)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", layer.folder.path_of("_stream")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
