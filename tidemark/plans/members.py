"""Staff list: incremental load into its history target, and views of that history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import fingerprint
from tidemark.operators.changes import anti_join, append_new_rows, new_rows
from tidemark.operators.history import column_changes, latest_version, version_intervals
from tidemark.operators.schema import apply_mapping, require_schema
from tidemark.plans.declarations import MEMBER_COLUMNS, MEMBER_SHA, mapping, names
from tidemark.sources.tables import RawTables
from tidemark.sources.targets import Target

COLUMNS = names(MEMBER_COLUMNS)
DEFAULT_AT = "2024-01-01T00:00:00+00:00"


def mapped(source: DataFrame) -> DataFrame:
    """The 21 declared staff-list columns, in fingerprint order."""
    return apply_mapping(source, mapping(MEMBER_COLUMNS))


def new_member_rows(source: DataFrame, stored: DataFrame, at=None) -> DataFrame:
    """Staff rows whose fingerprint is not in ``stored``, hash first, stamped ``at``."""
    return new_rows(mapped(source), stored, MEMBER_SHA, at)


def load(spark: SparkSession, source: DataFrame, target: Target, at=None) -> DataFrame:
    """Append the new staff-list rows to ``target`` and return them (after the schema gate)."""
    require_schema(source, MEMBER_COLUMNS, "member_list")
    return append_new_rows(spark, mapped(source), target, MEMBER_SHA, at)


def load_members_ignoring_last_login(spark: SparkSession, source_dir: str, at=DEFAULT_AT) -> DataFrame:
    """Incremental load whose fingerprint leaves out last_login (recomputed the same way for the
    target rows), so sign-ins alone do not create new versions."""
    tables = RawTables(spark, source_dir)
    stable = [c for c in COLUMNS if c != "last_login"]
    history = tables("member_list_history")
    stored = history.select(fingerprint(history, stable).alias("stable_sha"))
    return new_rows(mapped(require_schema(tables("member_list"), MEMBER_COLUMNS, "member_list")), stored, "stable_sha", at, cols=stable)


def current_members_from_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest stored version of each member (greatest load instant, then greatest
    fingerprint), with the number of distinct versions stored for the member."""
    history = RawTables(spark, source_dir)("member_list_history")
    return latest_version(history, ["member_identifier"], ["insert_date", MEMBER_SHA], count_distinct=MEMBER_SHA)


def departed_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members stored in the history who are no longer in the current staff list, with their
    latest stored record id and load instant."""
    tables = RawTables(spark, source_dir)
    history = tables("member_list_history").select("member_identifier", "insert_date", MEMBER_SHA, "member_recid")
    latest = latest_version(history, ["member_identifier"], ["insert_date", MEMBER_SHA])
    gone = anti_join(latest, tables("member_list").select("member_identifier"), ["member_identifier"])
    return gone.select("member_identifier", "member_recid", F.col("insert_date").alias("last_insert_date"))


def member_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals, one per stored member version."""
    history = RawTables(spark, source_dir)("member_list_history")
    return version_intervals(history, "member_identifier", MEMBER_SHA, "insert_date")


def member_column_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per member in the current staff list, the declared columns whose value differs from the
    member's latest stored version, as (member_identifier, column, old text, new text).

    Copies of a member in the list are one row. Shows exactly which fields a load will record
    as a new version (for instance whether only ``last_login`` moved).
    """
    tables = RawTables(spark, source_dir)
    current = mapped(tables("member_list")).distinct()
    stored = latest_version(tables("member_list_history").select(*COLUMNS, "insert_date", MEMBER_SHA),
                            ["member_identifier"], ["insert_date", MEMBER_SHA])
    return column_changes(current, stored, "member_identifier", [c for c in COLUMNS if c != "member_identifier"])
