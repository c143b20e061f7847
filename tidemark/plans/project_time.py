"""Project-time report: incremental load into its history target, and audits of it.

The load maps the raw rows to the 11 declared columns, fingerprints them, anti-joins the
fingerprints against those stored in the target and appends the new rows with one load instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import fingerprint
from tidemark.functions.loadtime import load_instant, with_load_time
from tidemark.operators.changes import anti_join, append_new_rows, new_rows, unstored
from tidemark.operators.schema import apply_mapping, require_schema
from tidemark.plans.declarations import PROJECT_TIME_COLUMNS, PROJECT_TIME_SHA, mapping, names
from tidemark.sources.marks import instant_lit, max_instant
from tidemark.sources.tables import RawTables
from tidemark.sources.targets import Target, append_table, read_target, stage, target_exists

COLUMNS = names(PROJECT_TIME_COLUMNS)
# Load instant the reports use when none is given.
DEFAULT_AT = "2024-01-01T00:00:00+00:00"
# Marker meaning "use the instant of the target's latest load as the mark".
LATEST_LOAD = "latest_load"


def mapped(source: DataFrame) -> DataFrame:
    """The 11 declared columns, in fingerprint order."""
    return apply_mapping(source, mapping(PROJECT_TIME_COLUMNS))


def new_project_time_rows(source: DataFrame, stored: DataFrame, at=None) -> DataFrame:
    """Source rows whose fingerprint is not in ``stored`` (a frame with the fingerprint column)."""
    return new_rows(mapped(source), stored, PROJECT_TIME_SHA, at)


def load(spark: SparkSession, source: DataFrame, target: Target, at=None) -> DataFrame:
    """Append the new project-time rows to ``target`` and return them. A source lacking a
    declared column, or holding one with another type, stops the load before anything runs."""
    require_schema(source, PROJECT_TIME_COLUMNS, "project_time")
    return append_new_rows(spark, mapped(source), target, PROJECT_TIME_SHA, at)


def initial_load(spark: SparkSession, source: DataFrame, target: Target, at=None,
                 target_absent: bool = False) -> DataFrame:
    """First load into a target that does not exist yet: every row is fingerprinted, stamped
    and written, creating the target with the output's schema.

    Runs only when the caller states the target is absent, and refuses if it exists: an
    unreachable target is an error, never an empty one.
    """
    if not target_absent:
        raise ValueError("initial_load needs target_absent=True; use load() for an existing target")
    if target_exists(spark, target):
        raise ValueError(f"target {target.location!r} already exists; use load()")
    require_schema(source, PROJECT_TIME_COLUMNS, "project_time")
    rows = mapped(source)
    out = with_load_time(rows.select(fingerprint(rows).alias(PROJECT_TIME_SHA), *COLUMNS), "insert_date", at)
    staged = stage(out, "initial")
    append_table(staged, target)
    return staged


def _with_day(source: DataFrame) -> DataFrame:
    """Mapped rows with their UTC extraction day and fingerprint (independent of session zone)."""
    require_schema(source, PROJECT_TIME_COLUMNS, "project_time")
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("extracted_at")) / F.lit(86_400_000_000)).cast("int"))
    rows = apply_mapping(source.withColumn("_day", day), [("_day", "date", "_day", "date")] + mapping(PROJECT_TIME_COLUMNS))
    return rows.withColumn(PROJECT_TIME_SHA, fingerprint(rows, COLUMNS))


def replay_new_rows(keyed: DataFrame, stored: DataFrame, probe: bool = False) -> DataFrame:
    """One set-based pass over a span of days: rows whose fingerprint is not in ``stored`` and
    whose day is the first day that fingerprint occurs, stamped with the next UTC midnight.

    This equals loading the days one by one in order, each seeing the earlier days' appends: a
    row is appended exactly when its fingerprint is in neither the target nor an earlier day, and
    copies within its own day are all appended. The first day per fingerprint is a grouped
    minimum (partially aggregated before the shuffle), joined back on the fingerprint. With
    ``probe`` the stored side is probed by a size-checked broadcast (see
    :func:`~tidemark.operators.changes.unstored`) instead of being shuffled.
    """
    fresh = unstored(keyed, stored, PROJECT_TIME_SHA) if probe else anti_join(keyed, stored, [PROJECT_TIME_SHA])
    firsts = fresh.groupBy(PROJECT_TIME_SHA).agg(F.min("_day").alias("_first"))
    kept = fresh.join(firsts, PROJECT_TIME_SHA).where(F.col("_day") == F.col("_first"))
    stamp = F.timestamp_seconds((F.unix_date(F.col("_day")) + 1).cast("bigint") * 86_400)
    return kept.select(PROJECT_TIME_SHA, *COLUMNS, stamp.alias("insert_date"))


def replay_by_day(spark: SparkSession, source: DataFrame, target: Target, marks,
                  days_per_append: int | None = 31, mark_name: str = "project_time_replay") -> DataFrame:
    """Backfill by running the incremental load once per UTC extraction day, in day order.

    Days are processed in spans of ``days_per_append`` days (None: all remaining days in one
    span). Each span is computed in one set-based pass (:func:`replay_new_rows`) against the
    target as the previous spans left it, appended, and only then recorded in ``marks`` as done;
    a stopped replay therefore resumes at the first day not appended. A span reads the source
    through a range filter on ``extracted_at`` itself, which the scan can push down. Returns
    every row appended by this run.
    """
    done = marks.get(mark_name)
    if done is not None:
        source = source.where(F.col("extracted_at") >= instant_lit(_midnight(done.date() + dt.timedelta(days=1))))
    first, last = source.agg(F.min(F.unix_micros("extracted_at")), F.max(F.unix_micros("extracted_at"))).first()
    outputs = []
    if first is not None:
        first_day = dt.date(1970, 1, 1) + dt.timedelta(days=first // 86_400_000_000)
        last_day = dt.date(1970, 1, 1) + dt.timedelta(days=last // 86_400_000_000)
        span = (last_day - first_day).days + 1 if days_per_append is None else days_per_append
        start = first_day
        while start <= last_day:
            end = min(start + dt.timedelta(days=span - 1), last_day)
            rows = source.where((F.col("extracted_at") >= instant_lit(_midnight(start)))
                                & (F.col("extracted_at") < instant_lit(_midnight(end + dt.timedelta(days=1)))))
            stored_now = read_target(spark, target, [PROJECT_TIME_SHA])
            staged = stage(replay_new_rows(_with_day(rows), stored_now, probe=True), "replay")
            append_table(staged, target)
            marks.put(mark_name, _midnight(end))
            outputs.append(staged)
            start = end + dt.timedelta(days=1)
    if not outputs:
        empty = _with_day(source.where(F.lit(False)))
        return replay_new_rows(empty, empty.select(PROJECT_TIME_SHA))
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


# ---- reports over the raw table and the history target ------------------------------------


def fingerprint_project_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """(report_row_id, fingerprint) for every raw project-time row."""
    raw = RawTables(spark, source_dir)("project_time")
    rows = apply_mapping(raw, [("report_row_id", "bigint", "report_row_id", "bigint")] + mapping(PROJECT_TIME_COLUMNS))
    return rows.select("report_row_id", fingerprint(rows, COLUMNS).alias(PROJECT_TIME_SHA))


def batch_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped rows occurring two or more times in one batch, with their copy count and the
    smallest report_row_id among the copies (all of them would be appended together)."""
    raw = RawTables(spark, source_dir)("project_time")
    rows = raw.select("report_row_id", *mapped(raw).columns)
    return (rows.groupBy(*COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("report_row_id").alias("min_report_row_id"))
            .where(F.col("n_copies") >= 2))


def fingerprint_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints carried by two or more distinct mapped rows, whose changes a load misses."""
    rows = mapped(RawTables(spark, source_dir)("project_time"))
    variants = rows.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    variants = variants.withColumn(PROJECT_TIME_SHA, fingerprint(variants, COLUMNS))
    return (variants.groupBy(PROJECT_TIME_SHA)
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("_n").cast("bigint").alias("n_rows"))
            .where(F.col("n_variants") >= 2))


def vanished_project_time_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored fingerprints that no current source row reproduces (deletes are never carried
    over), with their stored copies and first and last load instants."""
    tables = RawTables(spark, source_dir)
    rows = mapped(tables("project_time"))
    current = rows.select(fingerprint(rows, COLUMNS).alias(PROJECT_TIME_SHA))
    stored = tables("project_time_history").groupBy(PROJECT_TIME_SHA).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("insert_date").alias("first_insert_date"),
        F.max("insert_date").alias("last_insert_date"))
    return anti_join(stored, current, [PROJECT_TIME_SHA])


def _latest_load(history: DataFrame) -> dt.datetime | None:
    return max_instant(history, "insert_date")


def _resolve_mark(history: DataFrame, mark):
    if isinstance(mark, str) and mark == LATEST_LOAD:
        return _latest_load(history)
    if isinstance(mark, str):
        return load_instant(mark)
    return mark


def bookmark_gap_project_time(spark: SparkSession, source_dir: str, mark=LATEST_LOAD) -> DataFrame:
    """Rows a bookmarked load skipped: extracted at or below the mark, yet their fingerprint is
    stored nowhere in the target. The mark defaults to the instant of the target's latest load;
    a NULL mark gives no rows."""
    tables = RawTables(spark, source_dir)
    raw, history = tables("project_time"), tables("project_time_history")
    mark = _resolve_mark(history, mark)
    if mark is None:
        raw = raw.where(F.lit(False))
    else:
        raw = raw.where(F.col("extracted_at") <= instant_lit(mark))
    rows = raw.select("report_row_id", "extracted_at", *mapped(raw).columns)
    hashed = rows.select("report_row_id", "extracted_at", fingerprint(rows, COLUMNS).alias(PROJECT_TIME_SHA))
    return anti_join(hashed, history.select(PROJECT_TIME_SHA), [PROJECT_TIME_SHA]).select(
        "report_row_id", "extracted_at", PROJECT_TIME_SHA)


def bookmarked_load(spark: SparkSession, source: DataFrame, target: Target, marks, at=None,
                    mark_name: str = "project_time") -> DataFrame:
    """Incremental load that reads only rows extracted after the stored mark, then advances the
    mark to the greatest extraction instant it read, after the append has succeeded."""
    mark = marks.get(mark_name)
    if mark is not None:
        source = source.where(F.col("extracted_at") > instant_lit(mark))
    # Pin the upper end now, so rows arriving during the run wait for the next one.
    upper = max_instant(source, "extracted_at")
    if upper is not None:
        source = source.where(F.col("extracted_at") <= instant_lit(upper))
    delta = load(spark, source, target, at)
    if upper is not None:
        marks.put(mark_name, upper)
    return delta


def load_project_time_ignoring_refresh(spark: SparkSession, source_dir: str, at=DEFAULT_AT) -> DataFrame:
    """Incremental load whose fingerprint leaves out refresh_date_time, computed for source rows
    and, from their own columns, for the target rows, so refresh-only changes are not new."""
    tables = RawTables(spark, source_dir)
    stable = COLUMNS[:-1]
    rows = mapped(require_schema(tables("project_time"), PROJECT_TIME_COLUMNS, "project_time"))
    history = tables("project_time_history")
    stored = history.select(fingerprint(history, stable).alias("stable_sha"))
    return new_rows(rows, stored, "stable_sha", at, cols=stable)


def estimate_new_project_time_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Before a large load: how many rows the source has and how many of them the load would append.

    Both are counted, from the fingerprints alone; no other column leaves the scan.
    """
    tables = RawTables(spark, source_dir)
    rows = mapped(tables("project_time"))
    hashed = rows.select(fingerprint(rows, COLUMNS).alias(PROJECT_TIME_SHA))
    missing = anti_join(hashed, tables("project_time_history"), [PROJECT_TIME_SHA])
    return missing.agg(F.lit(hashed.count()).cast("bigint").alias("source_rows"),
                       F.count(F.lit(1)).cast("double").alias("est_new_rows"))


def pending_project_time_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Before a load: per project, how many source rows the incremental load would append and
    how many distinct fingerprints they carry; a volume check on the next load, by project.

    The delta is aggregated per project inside each task before the shuffle, so a project with a
    large share of the rows does not load one reducer.
    """
    tables = RawTables(spark, source_dir)
    delta = new_project_time_rows(tables("project_time"), tables("project_time_history"), DEFAULT_AT)
    return delta.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_new_rows"), F.count_distinct(PROJECT_TIME_SHA).alias("n_new_fingerprints"))
