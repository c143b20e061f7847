"""Reports on booked hours, with expected rows worked out by hand on tables made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.hours import hours_value
from tidemark.operators.asof import version_in_force
from tidemark.operators.hierarchy import all_superiors
from tidemark.plans import hours


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


@pytest.fixture
def tables(spark, scratch):
    """A writer of tables; returns the folder that holds them."""
    def write(**made):
        for name, (rows, schema) in made.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def number(text):
    return Decimal(text).quantize(Decimal("0.0001"))


def test_hours_text(spark):
    texts = {"1.5": "1.5", " 2.00 ": "2", "123456789.1234": "123456789.1234", "1234567890": None, "1.23456": None, "-1": None,
             "": None, "n/a": None, "1.": None, ".5": None, "1,5": None, "\t1": None, "1\n": None, "١": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", hours_value("t")).collect()
    assert {r[0]: r[1] for r in rows} == {t: v and number(v) for t, v in texts.items()}


def superiors_by_walking(staff):
    lines = set()
    for member in staff:
        above, level = staff.get(member), 1
        while above in staff and (member, above) not in {x[:2] for x in lines}:
            lines.add((member, above, level))
            above, level = staff[above], level + 1
    return lines


def test_all_superiors_equal_a_walk(spark):
    pick = random.Random(4)
    staff = {f"m{i}": f"m{pick.randint(0, 80)}" for i in range(60)}  # loops, and superiors who are no members
    staff |= {f"c{i}": f"c{i + 1}" for i in range(20)} | {"self": "self", "top": None}
    rows = all_superiors(spark.createDataFrame(list(staff.items()), "m string, s string"), "m", "s")
    assert {tuple(r) for r in rows.collect()} == superiors_by_walking(staff)


ENTRIES = "time_entry_id long, loaded_at timestamp, member_identifier string, hours string"


def test_team_hours(spark, tables):
    folder = tables(
        member_list=([("ceo", None), ("ann", "ceo"), ("ann", "ceo"), ("bo", "ann"), ("cy", "ann "), ("x", "y"), ("y", "x"), ("z", "x")],
                     "member_identifier string, reports_to string"),
        timesheet_entries=([(1, at(1), "bo", "1.5"), (1, at(1), "bo", "1.5"), (2, at(1), "ann", "2"), (2, at(2), "ann", "n/a"),
                            (3, at(1), "x", "4"), (4, at(1), "z", " 8"), (5, at(1), "ann", "1"), (5, at(1), "bo", "16"),
                            (6, at(1), "cy", "99")], ENTRIES))
    assert found(hours.team_hours_by_manager(spark, folder)) == sorted([
        ("ceo", 1, 2, number("17.5")), ("ann", 1, 1, number("17.5")),
        ("x", 2, 2, number("8")), ("y", 1, 2, number("12"))], key=str)


VERSIONS = ("member_identifier string, insert_date timestamp, memberlist_sha string, department string, work_role string, title string")


def test_version_in_force_on_the_day(spark, tables):
    folder = tables(
        timesheet_entries=([(1, at(9), dt.date(2024, 3, d) if d else None, m, "Bank", "1") for d, m in
                            [(1, "ann"), (2, "ann"), (2, "ann"), (3, "ann"), (9, "ann"), (9, "Ann"), (None, "ann"), (5, None)]],
                           "time_entry_id long, loaded_at timestamp, date date, member_identifier string, vertical string, hours string"),
        member_list_history=([("ann", at(2, 23), "a", "Old", None, "t"), ("ann", at(2, 1), "z", "Older", "r", "t"),
                              ("ann", at(4), "b", None, "r", "t"), ("ann", at(4), "b", "New", "r", "t"), ("ann", at(4), "a", "No", "r", "t"),
                              ("ann", at(4), "b", "New", "r", "t"), (None, at(1), "n", "None", "r", "t")], VERSIONS))
    rows = hours.timesheets_with_member_version(spark, folder)
    assert rows.columns == ["time_entry_id", "loaded_at", "date", "member_identifier", "vertical", "hours",
                            "memberlist_sha", "version_date", "department", "work_role"]
    old, new, none = ("a", at(2, 23), "Old", None), ("b", at(4), "New", "r"), (None,) * 4
    assert sorted((str(r.date), str(r.member_identifier), tuple(r)[6:]) for r in rows.collect()) == sorted([
        ("2024-03-01", "ann", none), ("2024-03-02", "ann", old), ("2024-03-02", "ann", old), ("2024-03-03", "ann", old),
        ("2024-03-09", "ann", new), ("2024-03-09", "Ann", none), ("None", "ann", none), ("2024-03-05", "None", none)])


def test_rows_of_a_busy_member_are_split(spark):
    """Rows of one key and day meet their version in an equality join, which adaptive execution can split."""
    entries = spark.range(60_000).selectExpr("if(id < 0, 'bo', 'ann') AS m", "date_add(date'2024-03-05', int(id / 60000)) AS day", "uuid() AS note")
    versions = spark.createDataFrame([("ann", at(d), str(d)) for d in range(1, 9)], "m string, since timestamp, v string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = version_in_force(entries.repartition(8), versions, "m", "day", "since")
        assert {(r.v, r.n) for r in found.groupBy("v").agg(F.count("*").alias("n")).collect()} == {("5", 60_000)}
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_hours_by_vertical_after_corrections(spark, tables):
    day = lambda m, d: dt.date(2024, m, d)
    schema = "time_entry_id long, loaded_at timestamp, vertical string, date date, member_id long, hours string"
    rows = [(1, at(1), "Bank", day(1, 31), 7, "1"), (1, at(2), "Bank", day(2, 1), 7, "2.5"), (2, at(1), "Bank", day(2, 9), 7, "x"),
            (3, at(1), "Bank", day(2, 9), 8, "1"), (4, at(1), "bank", day(2, 9), 8, "1"), (5, at(1), "Bank", day(2, 9), 8, "1"),
            (5, at(2), None, day(2, 9), 8, "1"), (6, at(1), "HITRUST", day(2, 9), 9, None), (7, at(1), "HITRUST", day(2, 2), 1, "1"),
            (7, at(1), None, day(2, 2), 1, "5")]
    expected = [("bank_timesheet", day(2, 1), 3, 2, number("3.5"), 1), ("hittrust_timesheet", day(2, 1), 2, 2, number("1"), 1)]
    for copies in (1, 2):
        folder = tables(timesheet_entries=(rows * copies, schema))
        assert found(hours.timesheet_hours_by_vertical(spark, folder)) == expected


def test_reconciled_project_hours(spark, tables):
    folder = tables(
        project_time=([(1, "1.5"), (1, "1.5"), (1, "?"), (2, None), (None, "5")], "project_id long, hours string"),
        project_scorecard=([(1, "2", "10"), (1, "0.25", ""), (3, "TBD", "7"), (None, "1", "1")],
                           "project_id long, actual_hours string, estimated_hours string"))
    n = number
    assert found(hours.reconcile_project_hours(spark, folder)) == [
        (1, n("3"), n("2.25"), n("10"), n("0.75"), 1), (2, None, None, None, None, 1), (3, None, None, n("7"), None, 0)]


def test_department_hours(spark, tables):
    folder = tables(
        member_list=([("a", " Ann", "Lee", "Audit"), ("a", " Ann", "Lee", "Audit"), ("b", "Bo", "Ek", "Tax"), ("c", "bo ", " EK", "Law"),
                      ("d", None, None, "None")], "member_identifier string, first_name string, last_name string, department string"),
        project_time=([("ann  lee", "1", "Billable"), ("Ann Lee ", "2", "No"), ("Bo Ek", "4", " billable "), ("Cy", "8", None), (None, "x", None),
                       (" ", "1", "billable")], "member_name string, hours string, billabe string"))
    n = number
    assert found(hours.department_billable_hours(spark, folder)) == [
        ("ambiguous", None, 1, n("4"), n("4"), 0), ("member", "Audit", 2, n("3"), n("1"), 0), ("none", None, 3, n("9"), n("1"), 1)]
