"""The project-time incremental load run continuously over the raw table read as a stream.

Each micro-batch is fingerprinted and compared with the fingerprints the target holds at that
moment (so it sees earlier batches' appends), staged under a folder named by its batch id, and
appended. A micro-batch is small next to the history, so its fingerprints are broadcast and the
history is probed in its scan tasks rather than shuffled on every batch. The stream's checkpoint records which source files each batch read. A batch that
is replayed after a failure reuses its committed staged delta and appends only the staged rows
whose fingerprint the target still lacks, so nothing is appended twice and the staged folders
remain the record of what each batch loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import probed_new_rows, unstored
from tidemark.operators.schema import require_schema
from tidemark.plans.declarations import PROJECT_TIME_COLUMNS, PROJECT_TIME_SHA
from tidemark.plans.project_time import mapped
from tidemark.sources.files import filesystem_for
from tidemark.sources.targets import Target, append_table, read_target, stage


def committed(folder: str) -> bool:
    """True when a Spark write into ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    from pyarrow import fs as pafs

    filesystem, path = filesystem_for(f"{folder.rstrip('/')}/_SUCCESS")
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def start(spark: SparkSession, source_folder: str, schema: T.StructType, target: Target, checkpoint: str,
          deltas: str, at=None, available_now: bool = True, processing_time: str | None = None,
          max_files_per_trigger: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    """Start the streaming load of the Parquet files in ``source_folder`` (only those whose
    name matches ``file_glob``, when given). ``deltas`` receives each batch's appended rows.

    ``available_now`` processes what is there and stops; otherwise ``processing_time`` sets the
    trigger interval of a continuously running load.
    """
    require_schema(spark.createDataFrame([], schema), PROJECT_TIME_COLUMNS, "project_time")
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_folder)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{deltas}/batch_id={batch_id}"
        if committed(folder):
            # A replayed batch: some of its rows may have been appended before the failure.
            replayed = spark.read.parquet(folder)
            pending = unstored(replayed, read_target(spark, target, [PROJECT_TIME_SHA]), PROJECT_TIME_SHA)
        else:
            stored = read_target(spark, target, [PROJECT_TIME_SHA])
            pending = stage(probed_new_rows(mapped(batch), stored, PROJECT_TIME_SHA, at), "stream", folder=folder)
        append_table(pending, target)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def appended(spark: SparkSession, deltas: str) -> DataFrame:
    """All rows the streaming load appended so far, as staged per batch."""
    return spark.read.parquet(deltas).drop("batch_id")
