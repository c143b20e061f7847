"""Audits across all four history targets.

Each audit runs per table and the results are stacked with a ``history_table`` label. The four
branches are independent scans of different tables; none is a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import fingerprint
from tidemark.operators.history import load_sizes, repeated_keys
from tidemark.plans.declarations import (
    ACE_COLUMNS,
    ACE_SHA,
    MEMBER_COLUMNS,
    MEMBER_SHA,
    PROJECT_TIME_COLUMNS,
    PROJECT_TIME_SHA,
    SCORECARD_COLUMNS,
    SCORECARD_SHA,
    names,
)
from tidemark.sources.tables import RawTables

# History table -> (stored fingerprint column, business columns in fingerprint order).
HISTORIES = [
    ("project_time_history", PROJECT_TIME_SHA, names(PROJECT_TIME_COLUMNS)),
    ("member_list_history", MEMBER_SHA, names(MEMBER_COLUMNS)),
    ("project_scorecard_history", SCORECARD_SHA, names(SCORECARD_COLUMNS)),
    ("ace_config_history", ACE_SHA, names(ACE_COLUMNS)),
]


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def history_duplicate_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints stored in two or more rows of a history table, with rows and load count."""
    tables = RawTables(spark, source_dir)
    return _stack([
        repeated_keys(tables(name).select(sha, "insert_date"), sha, "insert_date")
        .select(F.lit(name).alias("history_table"), F.col(sha).alias("sha"), "n_rows", "n_loads")
        for name, sha, _ in HISTORIES])


def history_load_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct fingerprints each earlier load appended, per history table."""
    tables = RawTables(spark, source_dir)
    return _stack([
        load_sizes(tables(name).select(sha, "insert_date"), "insert_date", sha)
        .select(F.lit(name).alias("history_table"), "insert_date", "n_rows", "n_distinct_sha")
        for name, sha, _ in HISTORIES])


def verify_history_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows whose stored fingerprint differs from the one recomputed from their own
    business columns (e.g. after edits made directly in the target)."""
    tables = RawTables(spark, source_dir)
    frames = []
    for name, sha, cols in HISTORIES:
        df = tables(name)
        recomputed = fingerprint(df, cols)
        frames.append(df.select(F.lit(name).alias("history_table"), F.col(sha).alias("stored_sha"),
                                recomputed.alias("recomputed_sha"), "insert_date")
                      .where(~F.col("stored_sha").eqNullSafe(F.col("recomputed_sha"))))
    return _stack(frames)
