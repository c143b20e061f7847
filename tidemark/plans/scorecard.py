"""Project scorecard: incremental load into its history target, and views of that history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import is_iso_date
from tidemark.operators.changes import anti_join, append_new_rows, new_rows
from tidemark.operators.history import change_steps, column_changes, latest_version
from tidemark.operators.schema import apply_mapping, require_schema
from tidemark.plans.declarations import (
    SCORECARD_COLUMNS,
    SCORECARD_DATE_TEXT_COLUMNS,
    SCORECARD_SHA,
    mapping,
    names,
)
from tidemark.sources.tables import RawTables
from tidemark.sources.targets import Target

COLUMNS = names(SCORECARD_COLUMNS)
DEFAULT_AT = "2024-01-01T00:00:00+00:00"


def mapped(source: DataFrame) -> DataFrame:
    """The 27 declared scorecard columns, in fingerprint order."""
    return apply_mapping(source, mapping(SCORECARD_COLUMNS))


def new_scorecard_rows(source: DataFrame, stored: DataFrame, at=None) -> DataFrame:
    """Scorecard rows whose fingerprint is not in ``stored``, hash first, stamped ``at``."""
    return new_rows(mapped(source), stored, SCORECARD_SHA, at)


def load(spark: SparkSession, source: DataFrame, target: Target, at=None) -> DataFrame:
    """Append the new scorecard rows to ``target`` and return them (after the schema gate)."""
    require_schema(source, SCORECARD_COLUMNS, "project_scorecard")
    return append_new_rows(spark, mapped(source), target, SCORECARD_SHA, at)


def load_twice(spark: SparkSession, source: DataFrame, target: Target, at1, at2) -> DataFrame:
    """Two consecutive loads on the same input, the second reading the target as the first left
    it; returns the rows both appended (the second must append none)."""
    first = load(spark, source, target, at1)
    second = load(spark, source, target, at2)
    return first.unionByName(second)


def _latest_stored(history: DataFrame) -> DataFrame:
    return latest_version(history, ["id"], ["insert_date", SCORECARD_SHA])


def current_scorecard_from_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest stored version of each scorecard id, with its number of distinct versions."""
    history = RawTables(spark, source_dir)("project_scorecard_history")
    return latest_version(history, ["id"], ["insert_date", SCORECARD_SHA], count_distinct=SCORECARD_SHA)


def vanished_scorecard_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard ids stored in the history but gone from the source, with their version count,
    latest load instant and latest stored status."""
    tables = RawTables(spark, source_dir)
    history = tables("project_scorecard_history").select("id", "insert_date", SCORECARD_SHA, "project_status")
    latest = latest_version(history, ["id"], ["insert_date", SCORECARD_SHA], count_distinct=SCORECARD_SHA)
    gone = anti_join(latest, tables("project_scorecard").select("id"), ["id"])
    return gone.select("id", "n_versions", F.col("insert_date").alias("last_insert_date"),
                       F.col("project_status").alias("last_status"))


def scorecard_status_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each project's stored status changed (each id's first step included)."""
    history = RawTables(spark, source_dir)("project_scorecard_history")
    steps = change_steps(history, "id", "insert_date", SCORECARD_SHA, "project_status")
    return steps.select("id", "insert_date", F.col("old_value").alias("old_status"),
                        F.col("new_value").alias("new_status"))


def scorecard_column_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scorecard id, the declared columns whose current value differs from the latest
    stored version, as (id, column, old text, new text)."""
    tables = RawTables(spark, source_dir)
    current = mapped(tables("project_scorecard"))
    stored = _latest_stored(tables("project_scorecard_history").select(*COLUMNS, "insert_date", SCORECARD_SHA))
    return column_changes(current, stored, "id", [c for c in COLUMNS if c != "id"])


def nonstandard_scorecard_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard date texts that are not an ISO calendar date (yyyy-MM-dd naming a real day)."""
    raw = RawTables(spark, source_dir)("project_scorecard")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in SCORECARD_DATE_TEXT_COLUMNS])
    exploded = raw.select("id", F.inline(cells))
    return exploded.where(F.col("value").isNotNull() & ~is_iso_date("value")).select("id", "column_name", "value")
