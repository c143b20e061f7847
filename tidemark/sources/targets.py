"""History and snapshot targets, and staging.

A target is a plain value: a format, a location and writer options. Credentials come from the
caller through ``options``. Writes are kept apart from transformations, so every job can be
built and checked without touching a database.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import work_folder


class TargetUnavailable(RuntimeError):
    """A target could not be read; a load must stop rather than treat it as empty."""


@dataclass(frozen=True)
class Target:
    """Where a job writes.

    ``format`` is a file format (``parquet``, ``orc``, ...), ``jdbc`` (``location`` is the
    ``dbtable`` and ``options`` carry ``url``, ``user``, ``password``, ``batchsize``,
    ``numPartitions``), or ``table`` for a catalog table named by ``location``.
    """

    location: str
    format: str = "parquet"
    # Left out of the repr: options can carry credentials, and targets end up in logs.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def jdbc(cls, url: str, table: str, user: str | None = None, password: str | None = None,
             partition_column: str | None = None, lower_bound: int | None = None,
             upper_bound: int | None = None, num_partitions: int | None = None,
             batch_size: int = 10_000, **options: str) -> "Target":
        """A JDBC table. With ``partition_column`` and its bounds, reads use ``num_partitions``
        connections in parallel, each reading one range (a history's fingerprint column is then
        not pulled through a single connection); ``num_partitions`` also caps the connections
        a write opens, and ``batch_size`` rows go into each insert batch."""
        opts = {"url": url, "batchsize": str(batch_size), **options}
        if user is not None:
            opts["user"] = user
        if password is not None:
            opts["password"] = password
        if partition_column is not None:
            if lower_bound is None or upper_bound is None or num_partitions is None:
                raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
            opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                         "upperBound": str(upper_bound)})
        if num_partitions is not None:
            opts["numPartitions"] = str(num_partitions)
        return cls(table, "jdbc", opts)

    def child(self, name: str) -> "Target":
        """A sibling target in the same store, named ``name`` (a sub-folder for files)."""
        if self.format in ("jdbc", "table"):
            return Target(name, self.format, self.options)
        return Target(f"{self.location.rstrip('/')}/{name}", self.format, self.options)


def is_missing(err: AnalysisException) -> bool:
    """Whether ``err`` says that a path or table does not exist, as opposed to being unreadable."""
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    return cond in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND") or "Path does not exist" in str(err)


def read_target(spark: SparkSession, target: Target, columns: Sequence[str] | None = None,
                missing_schema: T.StructType | None = None) -> DataFrame:
    """The current contents of a target, optionally only ``columns``.

    Any failure raises :class:`TargetUnavailable`. Only a target confirmed missing is read as
    empty, and only when the caller passes ``missing_schema``: an unreachable database is never
    mistaken for an empty table.
    """
    try:
        if target.format == "jdbc":
            df = spark.read.format("jdbc").options(**target.options).option("dbtable", target.location).load()
        elif target.format == "table":
            df = spark.table(target.location)
        else:
            df = spark.read.format(target.format).options(**target.options).load(target.location)
    except AnalysisException as err:
        if missing_schema is not None and is_missing(err):
            return spark.createDataFrame([], missing_schema).select(*(columns or missing_schema.names))
        raise TargetUnavailable(f"cannot read target {target.location!r}: {err}") from err
    except Exception as err:
        raise TargetUnavailable(f"cannot read target {target.location!r}: {err}") from err
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise TargetUnavailable(f"target {target.location!r} lacks columns {missing}")
        df = df.select(*columns)
    return df


def target_exists(spark: SparkSession, target: Target) -> bool:
    """True when the target can be read, False when it is confirmed missing; any other failure
    (an unreachable database, missing credentials) raises :class:`TargetUnavailable`."""
    try:
        read_target(spark, target)
        return True
    except TargetUnavailable as err:
        cause = err.__cause__
        if isinstance(cause, AnalysisException) and is_missing(cause):
            return False
        raise


def append_table(df: DataFrame, target: Target) -> None:
    """Insert the rows of ``df`` into ``target``; existing rows are never changed."""
    if target.format == "jdbc":
        df.write.format("jdbc").options(**target.options).option("dbtable", target.location).mode("append").save()
    elif target.format == "table":
        # insertInto keeps the table's layout (bucketing included) and matches by position, so
        # the columns are first put in the table's own order.
        df.select(*df.sparkSession.table(target.location).columns).write.insertInto(target.location)
    else:
        df.write.format(target.format).options(**target.options).mode("append").save(target.location)


def replace_table(df: DataFrame, target: Target) -> None:
    """Replace the contents of ``target`` with ``df``; an empty ``df`` empties it.

    JDBC tables are truncated, not dropped, so their definition (types, keys, grants) stays.
    Never pass a lazy read of the same target: it would be emptied before it is read.
    """
    if target.format == "jdbc":
        (df.write.format("jdbc").options(**target.options).option("dbtable", target.location)
         .option("truncate", "true").mode("overwrite").save())
    elif target.format == "table":
        if df.sparkSession.catalog.tableExists(target.location):
            df.select(*df.sparkSession.table(target.location).columns).write.insertInto(target.location, overwrite=True)
        else:
            df.write.saveAsTable(target.location)
    else:
        df.write.format(target.format).options(**target.options).mode("overwrite").save(target.location)


def create_bucketed_table(df: DataFrame, name: str, bucket_col: str, buckets: int) -> Target:
    """Create catalog table ``name`` from ``df``, bucketed and sorted by ``bucket_col``.

    For a history target bucketed by its fingerprint column, every later load reads the stored
    fingerprints already hash-partitioned: the anti join shuffles only the (new) source rows,
    never the history, whose size grows with every load. Pick ``buckets`` so that one bucket of
    the history stays around a few hundred MiB; the load's shuffle then uses the same count.
    """
    df.write.bucketBy(buckets, bucket_col).sortBy(bucket_col).saveAsTable(name)
    return Target(name, "table")


def stage(df: DataFrame, purpose: str, partition_by: Sequence[str] = (), folder: str | None = None) -> DataFrame:
    """Write ``df`` once to shared storage and return the frame read back from the files.

    This cuts the lineage: a delta computed against a target keeps its rows after it has been
    appended to that target, later actions do not recompute it, and a lost executor costs a
    re-read of files rather than a re-run of the job.
    """
    spark = df.sparkSession
    path = folder or work_folder(spark, purpose)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
