"""Marks: how far an incremental job has read, kept between runs.

A mark store is an append-only table with one row per committed mark (name, instant, commit
time). The current mark of a name is its latest committed row. A job advances its mark only
after its write succeeded, so a failed run leaves the mark where it was and the next run reads
the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.targets import is_missing

_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("mark_micros", T.LongType(), True),
    T.StructField("committed_micros", T.LongType(), False),
])


def to_micros(at: dt.datetime) -> int:
    """Microseconds since the epoch of a timezone-aware instant."""
    if at.tzinfo is None:
        raise ValueError("marks are instants; pass a timezone-aware datetime")
    delta = at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(micros: int | None) -> dt.datetime | None:
    """The UTC instant for microseconds since the epoch (None stays None)."""
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def instant_lit(at: dt.datetime) -> Column:
    """A timestamp literal for a timezone-aware instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(to_micros(at)))


def max_instant(df: DataFrame, column: str) -> dt.datetime | None:
    """The greatest instant in ``column`` as a UTC datetime (one aggregate, one value back)."""
    return from_micros(df.agg(F.max(F.unix_micros(F.col(column)))).first()[0])


class MarkStore:
    """Marks kept as an append-only Parquet table at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def get(self, name: str) -> dt.datetime | None:
        """The latest committed mark of ``name``, or None before its first commit."""
        try:
            log = self.spark.read.schema(_SCHEMA).parquet(self.location)
        except AnalysisException as err:
            if is_missing(err):
                return None
            raise
        row = (log.where(F.col("name") == name)
               .agg(F.max_by("mark_micros", "committed_micros").alias("m"), F.count(F.lit(1)).alias("n"))
               .first())
        return None if row is None or row["n"] == 0 else from_micros(row["m"])

    def put(self, name: str, mark: dt.datetime | None) -> None:
        """Commit ``mark`` as the current mark of ``name`` (one appended row)."""
        now = to_micros(dt.datetime.now(dt.timezone.utc))
        value = None if mark is None else to_micros(mark)
        self.spark.createDataFrame([(name, value, now)], _SCHEMA).coalesce(1).write.mode("append").parquet(self.location)


def read_incremental(source: DataFrame, column: str, after: dt.datetime | None) -> tuple[DataFrame, dt.datetime | None]:
    """Rows with ``column`` greater than ``after`` (all rows when NULL), and the next mark.

    The next mark is the greatest value read, or ``after`` when nothing is new. The read is also
    capped at that value, so rows arriving while the job runs are left for the next run and
    consecutive runs partition the table exactly. The bounds are literals, so the scan prunes
    files and row groups by their statistics. Store the next mark only after the write that
    consumes the rows has succeeded.

    Use it only in front of incremental appends. A full refresh fed by it would keep just the
    newest increment, and a join fed by it on one side would miss the other side's earlier rows.
    """
    if after is not None:
        source = source.where(F.col(column) > instant_lit(after))
    upper = max_instant(source, column)
    if upper is None:
        return source.where(F.lit(False)), after
    return source.where(F.col(column) <= instant_lit(upper)), upper


def process_new_files(spark: SparkSession, folder: str, schema: T.StructType, checkpoint: str, handle_batch,
                      file_glob: str | None = None, file_format: str = "parquet") -> None:
    """Run ``handle_batch(frame, batch_id)`` over the files added to ``folder`` since the last
    run, then stop. The stream checkpoint is the mark: a run that fails is repeated from the same
    files next time, and a completed run is never repeated."""
    reader = spark.readStream.schema(schema).format(file_format)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    query = (reader.load(folder).writeStream.foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
