"""Insert-only change capture by content fingerprint.

A source row is new when its fingerprint is stored nowhere in the target. New rows are appended
with a load instant; older versions stay, deletes are not carried over, and a row that changes
A -> B -> A is not appended the second time. Identical new rows in one batch are all appended;
once their fingerprint is stored, later copies never are.

Each target must have a single writer: two loads running at once can both append the same new
rows. Appends are not atomic across the whole job on every store (JDBC commits per partition);
rerunning the load after a failure fills the gap, except that identical new rows split by the
failure are then appended only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.fingerprint import fingerprint
from tidemark.functions.loadtime import with_load_time
from tidemark.session import describe
from tidemark.sources.targets import Target, append_table, read_target, stage


def with_fingerprint(df: DataFrame, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Add the content fingerprint of ``cols`` (default: all current columns) as ``name``."""
    return df.withColumn(name, fingerprint(df, cols))


def anti_join(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key equals no key of ``existing``; NULL keys never match.

    Incoming duplicates are all kept. The join strategy is left to the planner: it broadcasts the
    existing keys only when their measured size is under the broadcast threshold. The existing keys
    are joined as they are: an aggregation below the join would keep adaptive execution from
    splitting the partition of a key that many incoming rows share.
    """
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def new_rows(source: DataFrame, stored: DataFrame, hash_col: str, at=None,
             cols: Sequence[str] | None = None, time_col: str = "insert_date") -> DataFrame:
    """The delta of an incremental load: fingerprint first, then the columns, then the load time.

    ``source`` is already mapped to the declared columns; ``stored`` holds the target's
    fingerprints in ``hash_col``. ``cols`` narrows the fingerprint to some of the columns.
    """
    business = source.columns
    hashed = with_fingerprint(source, hash_col, cols)
    delta = anti_join(hashed, stored.select(hash_col), [hash_col])
    return with_load_time(delta.select(hash_col, *business), time_col, at)


# Largest set of incoming fingerprints a load broadcasts to probe the target with. Beyond it the
# load shuffles both sides.
PROBE_BROADCAST_BYTES = 256 * 1024 * 1024
# What one fingerprint takes in the broadcast hash table.
PROBE_KEY_BYTES = 240


def probed_new_rows(source: DataFrame, stored: DataFrame, hash_col: str, at=None,
                    cols: Sequence[str] | None = None, time_col: str = "insert_date",
                    max_broadcast_bytes: int = PROBE_BROADCAST_BYTES) -> DataFrame:
    """The same rows as :func:`new_rows`, planned for a small batch against a large target.

    The fingerprinted batch is staged first, counted by an observation on that same write; the
    source is read only then, so rows that reach it later wait for the next load. When its
    fingerprints fit in ``max_broadcast_bytes`` they are broadcast, the target's fingerprints are
    probed against them inside its scan tasks (the target is never shuffled, however large it
    has grown), and the batch is anti-joined with the few fingerprints found, also broadcast
    since they are a subset of the checked set. A larger batch takes the shuffle anti join of
    :func:`new_rows`.
    """
    business = source.columns
    hashed = with_fingerprint(source, hash_col, cols)
    delta = unstored(hashed, stored, hash_col, max_broadcast_bytes)
    return with_load_time(delta.select(hash_col, *business), time_col, at)


def unstored(hashed: DataFrame, stored: DataFrame, hash_col: str,
             max_broadcast_bytes: int = PROBE_BROADCAST_BYTES) -> DataFrame:
    """Rows of ``hashed`` whose ``hash_col`` value is not in ``stored``, by broadcast probe when
    the incoming values fit in ``max_broadcast_bytes``, by :func:`anti_join` otherwise.

    ``hashed`` is computed once, into a staged copy that both ways read."""
    counted = Observation()
    batch = stage(hashed.observe(counted, F.count(F.lit(1)).alias("n")), "batch")
    if counted.get["n"] * PROBE_KEY_BYTES > max_broadcast_bytes:
        return anti_join(batch, stored, [hash_col])
    found = stored.select(hash_col).join(F.broadcast(batch.select(hash_col)), hash_col, "left_semi").distinct()
    return batch.join(F.broadcast(found), hash_col, "left_anti")


def append_new_rows(spark: SparkSession, source: DataFrame, target: Target, hash_col: str, at=None,
                    cols: Sequence[str] | None = None, time_col: str = "insert_date",
                    create_if_missing: bool = False,
                    max_broadcast_bytes: int = PROBE_BROADCAST_BYTES) -> DataFrame:
    """Run one incremental load: append to ``target`` the rows whose fingerprint it lacks.

    Reads only the fingerprint column of the target (an unreadable target stops the load; a
    missing one counts as empty only with ``create_if_missing``), computes the delta with
    :func:`probed_new_rows` (a broadcast probe for a batch whose fingerprints fit in
    ``max_broadcast_bytes``, a shuffle anti join otherwise), stages it once on shared storage,
    appends it and returns the staged rows. Staging matters: the delta is
    defined against the target it is appended to, so without it any later action would see its
    own appended rows and return nothing.
    """
    schema = T.StructType([T.StructField(hash_col, T.StringType())])
    stored = read_target(spark, target, [hash_col], missing_schema=schema if create_if_missing else None)
    describe(spark, f"stage new rows for {target.location}")
    delta = stage(probed_new_rows(source, stored, hash_col, at, cols, time_col, max_broadcast_bytes), "delta")
    describe(spark, f"append new rows to {target.location}")
    append_table(delta, target)
    return delta
