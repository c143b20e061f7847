"""Reading raw source tables.

Reads stay lazy and whole: no predicate or column list is fixed here, so Catalyst pushes the
filters and the column pruning of each job down into the Parquet scan (or the JDBC query).
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name_or_path: str, format: str | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """A catalog table by name, or a path read in ``format``."""
    if format is None:
        return spark.table(name_or_path)
    return spark.read.format(format).options(**(options or {})).load(name_or_path)


def read_jdbc(spark: SparkSession, url: str, table: str, **options: str) -> DataFrame:
    """A whole table over JDBC, read lazily.

    Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` to read with
    many connections at once; without them Spark reads through a single connection. Credentials
    (``user``, ``password``) always come from the caller.
    """
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()


def stream_location(table: DataFrame, path: str) -> tuple[str, str | None]:
    """The folder from which a stream reads ``table``, stored at ``path``, and the file name to pick there.

    Streams read folders. A table stored as a folder is read from it, whatever its files are called; one
    stored as a single file is picked by name from the folder that it lies in.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    files = table.inputFiles()
    parent, file = unquote(files[0]).split("/")[-2:] if len(files) == 1 else ("", "")
    return (folder or ".", name) if file == name != parent else (path, None)


class RawTables:
    """A folder of raw tables, one Parquet dataset per table, named ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        """Where table ``name`` lives."""
        return f"{self.folder}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
