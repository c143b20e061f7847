"""Timesheet routing over a stream: entries are appended to their vertical tables as they
arrive.

The routing label is a projection, and the sink is Spark's file sink partitioned by target
table: each ``target_table=<name>`` folder is one vertical table. The file sink commits each
micro-batch in its own log together with the stream's checkpoint, so a stop and restart neither
loses nor repeats a row, and readers of the table folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.routing import route_rows
from tidemark.plans.declarations import TIMESHEET_REPORT_COLUMNS, VERTICAL_ROUTES
from tidemark.sources.tables import RawTables, stream_location

LABEL = "target_table"
COLUMNS = ["time_entry_id", "loaded_at", *TIMESHEET_REPORT_COLUMNS]


def start(spark: SparkSession, source_folder: str, schema: T.StructType, tables_root: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None,
          max_files_per_trigger: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    """Start routing the Parquet files in ``source_folder`` (those matching ``file_glob``, when
    given), read as a stream, into ``tables_root``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    routed = route_rows(reader.parquet(source_folder), "vertical", VERTICAL_ROUTES, COLUMNS, LABEL)
    writer = (routed.writeStream.format("parquet").partitionBy(LABEL)
              .option("checkpointLocation", checkpoint).option("path", tables_root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def routed_so_far(spark: SparkSession, tables_root: str) -> DataFrame:
    """Everything committed to the vertical tables, labelled with the table."""
    return spark.read.parquet(tables_root).select(LABEL, *COLUMNS)


def streaming_timesheet_routing(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route the raw timesheet table, read as a stream, into vertical tables under ``out_dir``
    (default: a fresh folder in the session's shared work folder) and return what they hold."""
    from tidemark.session import work_folder

    out_dir = out_dir or work_folder(spark, "timesheet_stream")
    raw = RawTables(spark, source_dir)
    entries = raw("timesheet_entries")
    folder, file = stream_location(entries, raw.path("timesheet_entries"))
    query = start(spark, folder, entries.schema, f"{out_dir}/tables", f"{out_dir}/_checkpoint", file_glob=file)
    query.awaitTermination()
    return routed_so_far(spark, f"{out_dir}/tables")
