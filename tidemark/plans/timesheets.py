"""Timesheet entries: the vertical fan-out refresh and the reports around it.

The refresh routes each entry by its business vertical to one of eight vertical timesheet
tables and replaces all eight. The source is read once: routed rows are staged on shared
storage, split by target, and each target is then replaced from its own staged folder, sorted
by member name. Every target is replaced, even one that gets no rows; a failing target is
reported and the others still load.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.fields import field_columns, field_values, with_field_columns
from tidemark.operators.history import latest_version
from tidemark.operators.routing import (
    near_misses,
    route_label,
    refresh_routes,
    route_rows,
    stage_routes,
    unrouted_rows,
)
from tidemark.operators.schema import apply_mapping, require_schema, resolve_choice
from tidemark.plans.declarations import (
    TIMESHEET_COLUMNS,
    TIMESHEET_REPORT_COLUMNS,
    VERTICAL_ROUTES,
    mapping,
)
from tidemark.session import work_folder
from tidemark.sources.marks import instant_lit, read_incremental
from tidemark.sources.releases import Releases
from tidemark.sources.tables import RawTables
from tidemark.sources.targets import Target, replace_table, stage

LABEL = "target_table"
ORDER_BY = ["member_name"]

REPORT_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("vertical", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("error", T.StringType()),
])


def mapped(source: DataFrame) -> DataFrame:
    """The 26 declared timesheet columns in declared order; anything else dropped."""
    return apply_mapping(source, mapping(TIMESHEET_COLUMNS))


def map_timesheet_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw timesheet rows mapped onto the 26 declared columns."""
    return mapped(RawTables(spark, source_dir)("timesheet_entries"))


def split_custom_field_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mixed-type ``billing_ref`` custom field split into an integer and a string column."""
    raw = RawTables(spark, source_dir)("timesheet_entries").select("time_entry_id", "loaded_at", "custom_fields")
    out = resolve_choice(raw, "custom_fields", ["int", "string"], path="$.billing_ref", name="billing_ref")
    return out.select("time_entry_id", "loaded_at", "billing_ref_int", "billing_ref_string")


def route_timesheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each routed entry labelled with its vertical table; nothing is written."""
    raw = RawTables(spark, source_dir)("timesheet_entries")
    routed = route_rows(raw, "vertical", VERTICAL_ROUTES, ["time_entry_id", "loaded_at", "vertical"], LABEL)
    return routed.select("time_entry_id", "loaded_at", "vertical", LABEL)


def unrouted(source: DataFrame) -> DataFrame:
    """Entries no route takes, with ``null_vertical`` or ``unlisted_vertical``."""
    return unrouted_rows(source, "vertical", VERTICAL_ROUTES, ["time_entry_id", "loaded_at", "vertical"])


def quarantine(source: DataFrame, side_table: Target) -> DataFrame:
    """Replace ``side_table`` with the entries the refresh drops, with the reason; return them."""
    staged = stage(unrouted(source), "quarantine")
    replace_table(staged, side_table)
    return staged


def unrouted_timesheet_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the entries the refresh drops (NULL or unlisted vertical) into a side table
    under ``out_dir`` (default: a fresh folder in the session's shared work folder)."""
    out_dir = out_dir or work_folder(spark, "timesheets")
    raw = RawTables(spark, source_dir)("timesheet_entries")
    return quarantine(raw, Target(f"{out_dir}/unrouted_timesheet_rows"))


def vertical_near_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vertical spellings that miss a route only by case or surrounding white space."""
    return near_misses(RawTables(spark, source_dir)("timesheet_entries"), "vertical", VERTICAL_ROUTES)


def latest_timesheet_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest loaded version of each entry, with the number of distinct rows per entry."""
    raw = RawTables(spark, source_dir)("timesheet_entries")
    # Exact repeats count once: reduce to distinct rows first (a hash aggregation, partial before
    # the shuffle), then one row per entry from its distinct versions.
    # Dealing rows out by entry first lets both steps share one shuffle.
    distinct_rows = raw.repartition("time_entry_id").distinct()
    latest = latest_version(distinct_rows, ["time_entry_id"], ["loaded_at"], count_rows="n_versions")
    return latest.select(*raw.columns, "n_versions")


def unknown_timesheet_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timesheet member ids that match no staff record, with rows and a sample identifier."""
    tables = RawTables(spark, source_dir)
    per_member = tables("timesheet_entries").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("member_identifier").alias("any_member_identifier"))
    known = tables("member_list").select(F.col("member_recid").alias("member_id")).distinct()
    return per_member.join(known, "member_id", "left_anti")


def bookmarked_timesheet_read(spark: SparkSession, source_dir: str, mark=None) -> DataFrame:
    """Entries loaded after ``mark`` (every entry before the first run), all columns unchanged,
    with ``next_mark`` for the caller to store once its downstream write has succeeded."""
    raw = RawTables(spark, source_dir)("timesheet_entries")
    rows, nxt = read_incremental(raw, "loaded_at", mark)
    next_col = instant_lit(nxt) if nxt is not None else F.lit(None).cast("timestamp")
    return rows.withColumn("next_mark", next_col)


def vertical_rows(source: DataFrame, vertical: str) -> DataFrame:
    """One vertical's entries (exact match), 13 reporting columns, ordered by member name
    ascending with NULLs first (by code point). A hash of the row breaks ties, so one very busy
    member still spreads over several range partitions of the sort."""
    return (source.where(F.col("vertical") == F.lit(vertical)).select(*TIMESHEET_REPORT_COLUMNS)
            .orderBy(*_sort_keys()))


def _sort_keys():
    return [F.col("member_name").asc_nulls_first(), F.xxhash64(*TIMESHEET_REPORT_COLUMNS)]


def vertical_timesheet_extract(spark: SparkSession, source_dir: str, vertical: str = "Bank",
                               out_dir: str | None = None) -> DataFrame:
    """Replace one vertical's table under ``out_dir`` with its entries and return the table,
    ordered by member name."""
    out_dir = out_dir or work_folder(spark, "timesheets")
    name = dict(VERTICAL_ROUTES)[vertical]
    raw = RawTables(spark, source_dir)("timesheet_entries")
    target = Target(f"{out_dir}/{name}")
    replace_table(vertical_rows(raw, vertical), target)
    return spark.read.parquet(target.location).orderBy(*_sort_keys())


def stage_routed(source: DataFrame, folder: str | None = None):
    """Route once and stage, split by target table (see :func:`stage_routes`)."""
    return stage_routes(source, "vertical", VERTICAL_ROUTES, TIMESHEET_REPORT_COLUMNS, folder=folder, label=LABEL)


def stage_routed_timesheets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the routed rows once under ``out_dir``, one folder per target table, replacing any
    earlier staging; returns the staged rows read back."""
    out_dir = out_dir or work_folder(spark, "timesheets")
    staged, _, _ = stage_routed(RawTables(spark, source_dir)("timesheet_entries"), f"{out_dir}/staged")
    return staged


def refresh(spark: SparkSession, source: DataFrame, targets: Mapping[str, Target],
            stage_folder: str | None = None, parallelism: int = 8) -> tuple[DataFrame, DataFrame]:
    """Run the refresh; return (staged rows, report).

    The report has one row per configured route (target, vertical, rows routed, error) and one
    row with NULL target and vertical holding the number of dropped rows. ``parallelism`` caps
    how many targets are replaced at the same time.
    """
    require_schema(source, TIMESHEET_COLUMNS, "timesheet_entries")
    staged, counts, dropped = stage_routed(source, stage_folder)
    results = refresh_routes(spark, staged, VERTICAL_ROUTES, targets, ORDER_BY, LABEL, counts, parallelism)
    report = spark.createDataFrame(results + [(None, None, dropped, None)], REPORT_SCHEMA)
    return staged, report


class RefreshFailed(RuntimeError):
    """Some targets of a refresh still hold their old rows."""


def failed_targets(report: DataFrame) -> dict[str, str]:
    """The targets that a refresh report lists as failed, with their errors."""
    return {r[0]: r["error"] for r in report.where("error IS NOT NULL").collect()}


def vertical_targets(root: Target) -> dict[str, Target]:
    """The eight vertical tables in the store of ``root`` (folders under it for files, tables of
    the same database or catalog otherwise)."""
    return {name: root.child(name) for _, name in VERTICAL_ROUTES}


def _targets(out_dir: str) -> dict[str, Target]:
    return vertical_targets(Target(out_dir))


def refresh_vertical_timesheets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the eight vertical tables under ``out_dir``; returns their new contents, each
    labelled with its table. Raises :class:`RefreshFailed` once all were tried if any failed."""
    out_dir = out_dir or work_folder(spark, "timesheets")
    targets = _targets(out_dir)
    staged, report = refresh(spark, RawTables(spark, source_dir)("timesheet_entries"), targets, f"{out_dir}/_staged")
    if failed := failed_targets(report):
        raise RefreshFailed(f"targets not replaced: {failed}")
    return read_tables(spark, targets, staged.drop(LABEL).schema)


def read_tables(spark: SparkSession, targets: Mapping[str, Target], schema: T.StructType) -> DataFrame:
    """The contents of several file targets in one scan, each row labelled with its target
    (the name of the folder its file lies in)."""
    df = spark.read.schema(schema).parquet(*[t.location for t in targets.values()])
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return df.select(name.alias(LABEL), *schema.names)


def timesheet_refresh_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the refresh into ``out_dir`` and return its report."""
    out_dir = out_dir or work_folder(spark, "timesheets")
    _, report = refresh(spark, RawTables(spark, source_dir)("timesheet_entries"), _targets(out_dir),
                        f"{out_dir}/_staged")
    return report


def timesheet_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries whose id was loaded again with different hours: per such entry, the number of
    distinct hours values, the first and the latest hours by load time, and when each was
    loaded. Exact repeats are not corrections and are not listed."""
    raw = RawTables(spark, source_dir)("timesheet_entries").select("time_entry_id", "loaded_at", "hours")
    per_entry = raw.groupBy("time_entry_id").agg(
        F.count_distinct(F.coalesce(F.col("hours"), F.lit("\u0000null"))).alias("n_hours_values"),
        F.min(F.struct("loaded_at", "hours")).alias("_first"),
        F.max(F.struct("loaded_at", "hours")).alias("_last"))
    return (per_entry.where(F.col("n_hours_values") >= 2)
            .select("time_entry_id", "n_hours_values",
                    F.col("_first.hours").alias("first_hours"), F.col("_first.loaded_at").alias("first_loaded_at"),
                    F.col("_last.hours").alias("latest_hours"), F.col("_last.loaded_at").alias("latest_loaded_at")))


def inactive_member_timesheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time booked by members the staff list marks inactive (``inactive`` is ``true`` in any
    case): per member id, the entries, the first and last entry date and the staff identifier.

    Timesheet rows are aggregated per member first (partial aggregation, so a member with a
    large share of the entries is reduced inside each task), then joined to the distinct
    inactive staff records.
    """
    tables = RawTables(spark, source_dir)
    per_member = tables("timesheet_entries").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    inactive = (tables("member_list").where(F.lower(F.col("inactive")) == F.lit("true"))
                .groupBy(F.col("member_recid").alias("member_id"))
                .agg(F.min("member_identifier").alias("member_identifier")))
    return per_member.join(inactive, "member_id").select(
        "member_id", "member_identifier", "n_rows", "first_date", "last_date")


# Entries loaded more than this many days after the day they record count as late.
LATE_AFTER_DAYS = 14


def late_timesheet_entries(spark: SparkSession, source_dir: str, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Entries loaded more than ``after_days`` days after their date, with the vertical table
    they belong to (NULL when unrouted): late entries change tables that were already refreshed.
    Days are counted between the entry date and the UTC day of the load."""
    raw = RawTables(spark, source_dir)("timesheet_entries")
    load_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    late = F.datediff(load_day, F.col("date"))
    return (raw.select("time_entry_id", "date", "loaded_at", late.alias("days_late"),
                       route_label("vertical", VERTICAL_ROUTES).alias(LABEL))
            .where(F.col("days_late") > F.lit(after_days)))


def route_new_entries(spark: SparkSession, source: DataFrame, tables_root: str, marks,
                      mark_name: str = "timesheet_entries") -> DataFrame:
    """Append the entries loaded since the stored mark to their vertical tables, then advance
    the mark; returns the rows appended.

    The batch counterpart of the streaming routing: each ``target_table=<name>`` folder under
    ``tables_root`` is one vertical table. The routed rows are staged first, so the append and
    the returned frame are the same rows, and the mark moves only once the append has
    succeeded. A failed run is repeated in full by the next one; if it stopped between the append
    and the mark, its rows are then appended twice.
    """
    mark = marks.get(mark_name)
    rows, nxt = read_incremental(source, "loaded_at", mark)
    columns = ["time_entry_id", "loaded_at", *TIMESHEET_REPORT_COLUMNS]
    staged = stage(route_rows(rows, "vertical", VERTICAL_ROUTES, columns, LABEL), "routed")
    staged.write.mode("append").partitionBy(LABEL).parquet(tables_root)
    if nxt is not None and nxt != mark:
        marks.put(mark_name, nxt)
    return staged


def releases(spark: SparkSession, location: str, source: DataFrame) -> Releases:
    """The vertical tables as releases under ``location``; ``source`` gives their columns' types."""
    schema = source.select(*TIMESHEET_REPORT_COLUMNS).schema
    return Releases(spark, location, {name: schema for _, name in VERTICAL_ROUTES})


def release_tables(source: DataFrame) -> dict[str, DataFrame]:
    """The rows of each vertical table, ordered by member name. The source is read once, into a staged copy
    split by table."""
    staged, _, _ = stage_routed(source)
    return {name: staged.where(F.col(LABEL) == name).drop(LABEL).orderBy(*_sort_keys()) for _, name in VERTICAL_ROUTES}


def publish(published: Releases, source: DataFrame) -> int:
    """Publish all eight vertical tables at once from the timesheet entries; returns the release's number.

    Unlike :func:`refresh`, which replaces the tables one by one, readers never meet tables of two
    refreshes, and a failed or stopped run changes nothing for them."""
    require_schema(source, TIMESHEET_COLUMNS, "timesheet_entries")
    return published.publish(release_tables(source))


def published_tables(published: Releases) -> DataFrame:
    """What readers find in the eight tables, each row labelled with its table."""
    tables = [rows.select(F.lit(name).alias(LABEL), "*") for name, rows in published.read().items()]
    return reduce(DataFrame.union, tables)


def custom_fields(source: DataFrame, wide_table: Target) -> DataFrame:
    """Replace ``wide_table`` with one row per timesheet row and one typed column per custom field and kind
    of value, all found in the data; returns the values as rows: time_entry_id, loaded_at, column_name and
    value (as text)."""
    rows = source.select("time_entry_id", "loaded_at", "custom_fields")
    values = stage(field_values(rows, "custom_fields", ["time_entry_id", "loaded_at"]), "fields")
    columns = field_columns(values)
    replace_table(with_field_columns(rows, "custom_fields", columns), wide_table)
    mixed = sorted({f for f, _, c in columns if c != f})
    name = F.when(F.col("field").isin(mixed), F.concat_ws("_", "field", "kind")).otherwise(F.col("field"))
    return values.select("time_entry_id", "loaded_at", name.alias("column_name"), "value")


def resolve_custom_fields(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The custom fields of timesheet entries, with names and types found in the data; the wide table goes
    under ``out_dir`` (default: a fresh folder in the session's shared work folder)."""
    out_dir = out_dir or work_folder(spark, "timesheets")
    return custom_fields(RawTables(spark, source_dir)("timesheet_entries"), Target(f"{out_dir}/custom_fields"))
