"""Reports on booked hours: by team, vertical, project and department.

Timesheet entries are corrected by loading them again, so these reports count only the latest row of
each entry; repeating an input row changes nothing. Hours are text and are summed as exact decimals;
rows whose text is no plain number are counted where a report says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hours import hours_sum, hours_value
from tidemark.operators.asof import version_in_force
from tidemark.operators.hierarchy import all_superiors
from tidemark.operators.history import latest_version
from tidemark.operators.routing import route_rows
from tidemark.plans.declarations import MEMBER_SHA, VERTICAL_ROUTES
from tidemark.sources.tables import RawTables


def current_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the latest row of each timesheet entry. Among rows loaded at the same instant the one
    with the greatest ``columns`` counts, compared in order with NULL lowest."""
    return latest_version(entries.select("time_entry_id", "loaded_at", *columns), ["time_entry_id"], ["loaded_at", *columns])


def team_hours(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Per member with a team: direct reports, team size and the team's hours (see
    :func:`team_hours_by_manager`)."""
    staff = members.groupBy("member_identifier").agg(F.min("reports_to").alias("manager"))
    lines = all_superiors(staff, "member_identifier", "manager").filter("member_identifier != manager")
    booked = current_entries(entries, "member_identifier", "hours").groupBy("member_identifier").agg(hours_sum("hours").alias("hours"))
    return (lines.join(booked, "member_identifier", "left").groupBy(F.col("manager").alias("member_identifier"))
            .agg(F.count_if(F.col("level") == 1).alias("n_direct"), F.count("*").alias("n_team"),
                 F.coalesce(F.sum("hours"), F.lit(0)).cast("decimal(38,4)").alias("team_hours")))


def team_hours_by_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours booked by each manager's whole team, through all reporting levels. Nobody is in their own
    team, even where the staff list has people report to each other in a loop."""
    tables = RawTables(spark, source_dir)
    return team_hours(tables("member_list"), tables("timesheet_entries"))


def timesheets_with_member_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every timesheet row with the department and work role that its member had on that date, from the
    version of the staff history in force at the end of the day."""
    tables = RawTables(spark, source_dir)
    entries = tables("timesheet_entries").select("time_entry_id", "loaded_at", "date", "member_identifier", "vertical", "hours")
    versions = tables("member_list_history").select(
        "member_identifier", F.col("insert_date").alias("version_date"), MEMBER_SHA, "department", "work_role")
    found = version_in_force(entries, versions, "member_identifier", "date", "version_date",
                             [MEMBER_SHA, "department", "work_role"])
    return found.select(*entries.columns, MEMBER_SHA, "version_date", "department", "work_role")


def unread(hours: str | Column = "hours") -> Column:
    """How many rows have hours that are no plain number."""
    return F.count_if(hours_value(hours).isNull())


def timesheet_hours_by_vertical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, people and hours per vertical timesheet table and calendar month, after corrections."""
    entries = current_entries(RawTables(spark, source_dir)("timesheet_entries"), "vertical", "date", "member_id", "hours")
    routed = route_rows(entries, "vertical", VERTICAL_ROUTES, ["date", "member_id", "hours"])
    return routed.groupBy("target_table", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n_entries"), F.count_distinct("member_id").alias("n_members"),
        hours_sum("hours").alias("total_hours"), unread().alias("n_unread"))


def reconcile_project_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project, the hours booked in the time report beside the actual and estimated hours on its
    scorecards. A side on which nothing can be read is NULL."""
    tables = RawTables(spark, source_dir)
    booked = tables("project_time").groupBy("project_id").agg(
        hours_sum("hours", None).alias("booked_hours"), unread().alias("n_unread"))
    planned = tables("project_scorecard").groupBy("project_id").agg(
        hours_sum("actual_hours", None).alias("scorecard_hours"), hours_sum("estimated_hours", None).alias("estimated_hours"))
    return booked.join(planned, "project_id", "full").filter("project_id is not null").select(
        "project_id", "booked_hours", "scorecard_hours", "estimated_hours",
        (F.col("booked_hours") - F.col("scorecard_hours")).cast("decimal(38,4)").alias("difference"),
        F.coalesce("n_unread", F.lit(0)).alias("n_unread"))


def comparable_name(name: Column) -> Column:
    """A person's name without case and outer spaces, runs of spaces as one."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def department_billable_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and billable hours per department. The time report has only names; rows whose name belongs
    to several members or to none are reported by ``match``, without a department."""
    tables = RawTables(spark, source_dir)
    full = F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit("")))
    people = (tables("member_list").groupBy("member_identifier").agg(F.min(F.struct(full.alias("name"), "department")).alias("m"))
              .groupBy(comparable_name(F.col("m.name")).alias("name"))
              .agg(F.count("*").alias("n_people"), F.min("m.department").alias("department")).filter("name != ''"))
    billable = F.lower(F.trim("billabe")) == "billable"
    booked = tables("project_time").groupBy(comparable_name(F.col("member_name")).alias("name")).agg(
        F.count("*").alias("n_rows"), F.sum(hours_value("hours")).alias("total"),
        F.sum(F.when(billable, hours_value("hours"))).alias("billable"), unread().alias("n_unread"))
    match = F.when(F.col("n_people") == 1, "member").when(F.col("n_people") > 1, "ambiguous").otherwise("none")
    exact = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")
    return (booked.join(people, "name", "left")
            .groupBy(match.alias("match"), F.when(F.col("n_people") == 1, F.col("department")).alias("department"))
            .agg(F.sum("n_rows").alias("n_rows"), exact("total").alias("total_hours"), exact("billable").alias("billable_hours"),
                 F.sum("n_unread").alias("n_unread")))
