"""A journal of appends, so that an append which stopped part way can be finished exactly.

Stores append in many tasks, and a stop can leave some of the new rows in the target. Comparing
fingerprints alone cannot finish such a load: of two equal rows one may have arrived, and the other
would then count as stored. The journal therefore keeps the rows of an append until it is complete.
The next run first adds those of them that the target lacks, counting copies, and only then looks
for newer rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.marks import to_micros
from tidemark.sources.targets import Target, append_table, is_missing, read_target, stage

_LOG = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("at_micros", T.LongType(), False),
    T.StructField("complete", T.BooleanType(), False),
])


class AppendJournal:
    """The appends of several loads, each known by a ``name``, kept under the folder ``location``.

    One load of a name runs at a time, and each run has its own load instant.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _note(self, name: str, folder: str, at_micros: int, complete: bool) -> None:
        row = self.spark.createDataFrame([(name, folder, at_micros, complete)], _LOG).coalesce(1)
        row.write.mode("append").parquet(f"{self.location}/log")

    def _open(self, name: str) -> tuple[str, int] | None:
        """Folder and load instant of the append of ``name`` that was begun and not completed."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.location}/log")
        except AnalysisException as err:
            if is_missing(err):
                return None
            raise
        row = (log.filter(F.col("name") == name).groupBy("folder", "at_micros").agg(F.max("complete").alias("complete"))
               .filter("NOT complete").first())
        return row and (row.folder, row.at_micros)

    def finish(self, name: str, target: Target, time_col: str = "insert_date") -> DataFrame | None:
        """Complete the open append of ``name``; returns the rows added now, or None if none is open.

        What the stopped run did write is told by its load instant, and taken off copy by copy.
        """
        if (found := self._open(name)) is None:
            return None
        folder, at_micros = found
        rows = self.spark.read.parquet(folder)
        stored = read_target(self.spark, target, rows.columns).filter(F.col(time_col) == F.timestamp_micros(F.lit(at_micros)))
        missing = stage(rows.exceptAll(stored), "unfinished")
        append_table(missing, target)
        self._note(name, folder, at_micros, True)
        return missing

    def append(self, name: str, rows: DataFrame, target: Target, at: dt.datetime,
               write: Callable[[DataFrame, Target], None] = append_table) -> DataFrame:
        """Append ``rows``, all stamped with the load instant ``at``, to ``target`` by ``write``; returns them
        as kept in the journal."""
        folder = f"{self.location}/rows-{uuid.uuid4().hex}"
        kept = stage(rows, "journal", folder=folder)
        self._note(name, folder, to_micros(at), False)
        write(kept, target)
        self._note(name, folder, to_micros(at), True)
        return kept
