"""Session helpers: the shared work folder and the default settings of a load job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a load job wants from its session. Adaptive execution re-plans joins from runtime
# sizes, merges small shuffle partitions and splits skewed ones, which matters because a single
# fingerprint or member can hold a large share of the rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Bytes of input per shuffle partition the sizing below aims for: large enough that task overhead
# stays small, small enough that a partition sorts and aggregates in executor memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sized_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings for a load over ``input_bytes`` of input on ``cores`` executor cores.

    Shuffle partitions start at about one per ``TARGET_PARTITION_BYTES`` of input (at least two
    waves of the cores), and adaptive execution merges the ones that turn out small. Scans split
    files into 256 MiB pieces. Call it from a job's entry point and apply the result with
    ``spark.conf.set``; library functions never change session settings themselves.
    """
    partitions = max(2 * cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    conf = dict(RECOMMENDED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    })
    return conf


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and staged data.

    Staged files must live on storage every executor can reach, so a job never falls back to a
    machine-local folder: it uses the folder in ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``) and fails if there is none.
    """
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder that all executors can reach"
        )
    return folder.rstrip("/")


def describe(spark: SparkSession, text: str) -> None:
    """Label the Spark jobs this thread starts next (shown in event logs and monitoring)."""
    try:
        spark.sparkContext.setJobDescription(text)
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        pass


def default_parallelism(spark: SparkSession) -> int:
    """Task slots of the session's cluster, or the shuffle partition count where unknown."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Work folders this process has handed out, so that it can remove them (and only them) later.
_CREATED: list[str] = []


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's staged data."""
    folder = f"{checkpoint_dir(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"
    _CREATED.append(folder)
    return folder


def release_work_folders() -> int:
    """Remove the work folders this process created, once nothing reads them any more (frames
    returned by the loads read their staged rows from there). Returns how many were removed.
    Folders made by other processes, and any path passed in by a caller, are left alone."""
    from pyarrow import fs as pafs

    from tidemark.sources.files import filesystem_for

    removed = 0
    while _CREATED:
        filesystem, path = filesystem_for(_CREATED.pop())
        if filesystem.get_file_info(path).type == pafs.FileType.Directory:
            filesystem.delete_dir(path)
            removed += 1
    return removed
