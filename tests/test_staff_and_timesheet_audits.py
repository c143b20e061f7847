"""Audits of the staff list and the timesheets on small tables made up for the tests."""

import datetime as dt

import pytest

from tidemark.operators.changes import anti_join
from tidemark.plans import members, timesheets


def day(n, hour=0):
    return dt.datetime(2024, 3, n, hour)


@pytest.fixture
def tables(spark, scratch):
    """A writer of tables; returns the folder that holds them."""
    def write(**made):
        for name, (rows, schema) in made.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_departed_members_come_with_their_latest_stored_version(spark, tables):
    folder = tables(
        member_list=([("ann",), ("Bo",), (None,)], "member_identifier string"),
        member_list_history=([
            ("ann", 1, day(1), "a"), ("bo", 2, day(1), "a"), ("bo", 3, day(2), "b"), ("bo", 4, day(2), "a"),
            ("ann ", 5, day(1), "a")], "member_identifier string, member_recid long, insert_date timestamp, memberlist_sha string"))
    assert found(members.departed_members(spark, folder)) == [("ann ", 5, day(1)), ("bo", 3, day(2))]


def test_unknown_members_include_entries_without_one(spark, tables):
    folder = tables(
        member_list=([(1,), (None,)], "member_recid long"),
        timesheet_entries=([(1, "ann"), (2, "cy"), (2, "bo"), (2, "bo"), (None, "x")], "member_id long, member_identifier string"))
    assert found(timesheets.unknown_timesheet_members(spark, folder)) == [(2, 3, "bo"), (None, 1, "x")]


def test_near_misses_differ_only_in_case_or_outer_space(spark, tables):
    route, table = "Bank", "bank_timesheet"
    values = [route, route.upper() + " ", route.upper() + " ", f" {route}", route + "x", "", None]
    folder = tables(timesheet_entries=([(v,) for v in values], "vertical string"))
    assert found(timesheets.vertical_near_misses(spark, folder)) == sorted(
        [(route.upper() + " ", route, table, 2), (f" {route}", route, table, 1)], key=str)


def test_time_booked_by_inactive_members(spark, tables):
    folder = tables(
        member_list=([(1, "ann", "True"), (1, "ann", "true"), (2, "bo", "false"), (3, "cy", None), (4, "di", "TRUE")],
                     "member_recid long, member_identifier string, inactive string"),
        timesheet_entries=([(1, day(3).date()), (1, day(1).date()), (2, day(1).date()), (3, day(1).date()), (None, None)],
                           "member_id long, date date"))
    assert found(timesheets.inactive_member_timesheets(spark, folder)) == [
        (1, "ann", 2, day(1).date(), day(3).date())]


def test_corrections_are_entries_loaded_again_with_other_hours(spark, tables):
    folder = tables(timesheet_entries=([
        (1, day(1), "2"), (1, day(3), "4"), (1, day(2), "3"),  # corrected twice
        (2, day(1), "2"), (2, day(2), "2"),  # a repeat
        (3, day(1), "2"), (3, day(2), None)], "time_entry_id long, loaded_at timestamp, hours string"))
    assert found(timesheets.timesheet_corrections(spark, folder)) == [
        (1, 3, "2", day(1), "4", day(3)), (3, 2, "2", day(1), None, day(2))]


def test_late_entries_are_loaded_more_than_two_weeks_after_their_day(spark, tables):
    route, table = "Bank", "bank_timesheet"
    folder = tables(timesheet_entries=([
        (1, day(1).date(), day(15, 23), route), (2, day(1).date(), day(16), route), (3, day(1).date(), day(20), "?"),
        (4, None, day(20), route)], "time_entry_id long, date date, loaded_at timestamp, vertical string"))
    got = found(timesheets.late_timesheet_entries(spark, folder))
    assert got == [(2, day(1).date(), day(16), 15, table), (3, day(1).date(), day(20), 19, None)]


def test_a_hot_key_of_the_anti_join_is_split(spark, scratch):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        spark.range(60_000, numPartitions=8).selectExpr("if(id % 3 > 0, -1, id) key", "uuid() other").write.parquet(f"{scratch}/incoming")
        spark.range(0, 60_000, 2, numPartitions=4).selectExpr("id key").write.parquet(f"{scratch}/stored")
        new = anti_join(spark.read.parquet(f"{scratch}/incoming"), spark.read.parquet(f"{scratch}/stored"), ["key"])
        assert len(new.collect()) == 50_000
        assert "skew=true" in new._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
