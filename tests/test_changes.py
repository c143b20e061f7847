"""Incremental append by fingerprint, on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tidemark.operators.changes import append_new_rows
from tidemark.sources.targets import Target, TargetUnavailable, read_target

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("work_type", "work_role", "refresh")])
AT = dt.datetime(2024, 1, 1, 5, 30, tzinfo=dt.timezone(dt.timedelta(hours=5, minutes=30)))


def run(spark, target, rows, at=AT):
    src = spark.createDataFrame(rows, SCHEMA)
    return append_new_rows(spark, src, target, "sha", at, create_if_missing=True)


def stored(spark, target):
    return read_target(spark, target).count()


def test_empty_target_then_rerun(spark, scratch):
    target = Target(f"{scratch}/t")
    rows = [("a", "b", "1"), ("c", None, "2")]
    assert run(spark, target, rows).count() == 2
    assert run(spark, target, rows).count() == 0
    assert stored(spark, target) == 2


def test_identical_new_rows_all_appended(spark, scratch):
    target = Target(f"{scratch}/t")
    assert run(spark, target, [("a", "b", "1"), ("a", "b", "1")]).count() == 2
    assert run(spark, target, [("a", "b", "1")]).count() == 0


def test_a_b_a(spark, scratch):
    target = Target(f"{scratch}/t")
    assert run(spark, target, [("a", "x", "1")]).count() == 1
    assert run(spark, target, [("b", "x", "1")]).count() == 1
    assert run(spark, target, [("a", "x", "1")]).count() == 0
    assert stored(spark, target) == 2


def test_removed_row_keeps_target(spark, scratch):
    target = Target(f"{scratch}/t")
    run(spark, target, [("a", "x", "1"), ("b", "y", "2")])
    assert run(spark, target, [("a", "x", "1")]).count() == 0
    assert stored(spark, target) == 2


def test_value_moved_to_neighbouring_null_is_missed(spark, scratch):
    target = Target(f"{scratch}/t")
    run(spark, target, [("Admin", None, "1")])
    assert run(spark, target, [(None, "Admin", "1")]).count() == 0


def test_refresh_only_change_is_new(spark, scratch):
    target = Target(f"{scratch}/t")
    run(spark, target, [("a", "x", "2023-01-01 00:00:00")])
    assert run(spark, target, [("a", "x", "2023-01-02 00:00:00")]).count() == 1


def test_unreachable_target_is_an_error(spark, scratch):
    src = spark.createDataFrame([("a", "b", "c")], SCHEMA)
    target = Target(f"{scratch}/absent")
    with pytest.raises(TargetUnavailable):
        append_new_rows(spark, src, target, "sha", AT)


def test_load_time_is_one_instant(spark, scratch):
    target = Target(f"{scratch}/t")
    out = run(spark, target, [("a", "b", "1"), ("c", "d", "2")])
    got = {r[0] for r in out.selectExpr("date_format(insert_date, 'yyyy-MM-dd HH:mm:ss')").collect()}
    assert got == {"2024-01-01 00:00:00"}
    assert out.columns == ["sha", "work_type", "work_role", "refresh", "insert_date"]


def test_result_does_not_depend_on_partitioning(spark, scratch):
    rows = [(f"w{i % 7}", None if i % 3 else f"r{i}", str(i % 5)) for i in range(200)]
    a = run(spark, Target(f"{scratch}/a"), rows)
    src = spark.createDataFrame(rows, SCHEMA).repartition(13)
    b = append_new_rows(spark, src, Target(f"{scratch}/b"), "sha", AT, create_if_missing=True)
    assert sorted(a.collect()) == sorted(b.collect())


def test_hours_pattern_rejects_trailing_line_break(spark):
    from tidemark.functions.text import hours_problem, is_iso_date

    df = spark.createDataFrame([("1.5",), ("1.5\n",), (" 2.00",), ("",), ("-1",), ("n/a",), (None,)], "h string")
    got = [r[0] for r in df.select(hours_problem("h")).collect()]
    assert got == [None, "padded", "padded", "blank", "negative", "not_a_number", "null"]
    dates = spark.createDataFrame([("2023-01-05",), ("2023-01-05\n",), ("2023-02-30",), ("01/05/2023",)], "d string")
    assert [r[0] for r in dates.select(is_iso_date("d")).collect()] == [True, False, False, False]


def test_initial_load_refuses_an_existing_target(spark, scratch):
    from tidemark.plans import project_time

    raw = spark.createDataFrame([], "report_row_id bigint, hours string, billabe string, member_name string, "
                                    "work_type string, work_role string, agreement_id bigint, agreement_name string, "
                                    "project_id bigint, project_name string, phase_name string, "
                                    "refresh_date_time string, extracted_at timestamp")
    target = Target(f"{scratch}/pt")
    project_time.initial_load(spark, raw, target, AT, target_absent=True)
    with pytest.raises(ValueError):
        project_time.initial_load(spark, raw, target, AT, target_absent=True)


from hypothesis import given, settings
from hypothesis import strategies as st

CELL = st.one_of(st.none(), st.sampled_from(["", "a", "b", "a||b", "Ä", " a"]))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(CELL, CELL, CELL), min_size=0, max_size=12),
       st.lists(st.tuples(CELL, CELL, CELL), min_size=0, max_size=12))
def test_second_run_appends_nothing(spark, first, second):
    import hashlib
    import tempfile

    target = Target(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
    sha = lambda r: hashlib.sha256("||".join(v for v in r if v is not None).encode()).hexdigest()
    assert run(spark, target, first).count() == len(first)
    stored = {sha(r) for r in first}
    want = [r for r in second if sha(r) not in stored]
    assert run(spark, target, second).count() == len(want)
    assert run(spark, target, second).count() == 0


def _python_hours_problem(h):
    import re

    plain = re.compile(r"[0-9]+(\.[0-9]+)?")
    if h is None:
        return "null"
    if plain.fullmatch(h):
        return None
    if h.strip(" \t\n\x0b\f\r") == "":
        return "blank"
    if plain.fullmatch(h.strip(" \t\n\x0b\f\r")):
        return "padded"
    if h.startswith("-") and plain.fullmatch(h[1:]):
        return "negative"
    return "not_a_number"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789. -\t\nab,", max_size=7)), min_size=1, max_size=20))
def test_hours_reasons_match_brute_force(spark, values):
    from tidemark.functions.text import hours_problem

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i bigint, h string")
    got = [r[0] for r in df.orderBy("i").select(hours_problem("h")).collect()]
    assert got == [_python_hours_problem(v) for v in values]


def _python_is_iso_date(v):
    import datetime as pydt
    import re

    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        pydt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


DATEISH = st.one_of(
    st.dates(min_value=__import__("datetime").date(1, 1, 1)).map(lambda d: d.isoformat()),
    st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.text(alphabet="0123456789-/ T:", max_size=12))


@settings(max_examples=20, deadline=None)
@given(st.lists(DATEISH, min_size=1, max_size=20))
def test_iso_dates_match_brute_force(spark, values):
    from tidemark.functions.text import is_iso_date

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i bigint, d string")
    got = [r[0] for r in df.orderBy("i").select(is_iso_date("d")).collect()]
    assert got == [_python_is_iso_date(v) for v in values]


def test_release_removes_only_own_work_folders(spark, scratch):
    import os

    from tidemark.session import checkpoint_dir, release_work_folders

    release_work_folders()
    target = Target(f"{scratch}/t")
    out = run(spark, target, [("a", "b", "1")])
    assert out.count() == 1
    assert release_work_folders() >= 1
    assert os.path.isdir(f"{scratch}/t")
    assert spark.read.parquet(target.location).count() == 1
    assert checkpoint_dir(spark)


def test_probe_and_shuffle_paths_agree(spark, scratch, data_root):
    from tidemark.operators.changes import new_rows, probed_new_rows
    from tidemark.plans import project_time

    source = str(data_root / "odd")
    raw = project_time.mapped(spark.read.parquet(f"{source}/project_time.parquet"))
    stored = spark.read.parquet(f"{source}/project_time_history.parquet")
    sha = "Project_time_Data_sha"
    a = probed_new_rows(raw, stored, sha, AT).collect()
    b = probed_new_rows(raw, stored, sha, AT, max_broadcast_bytes=0).collect()
    c = new_rows(raw, stored, sha, AT).collect()
    assert sorted(a, key=str) == sorted(b, key=str) == sorted(c, key=str) and len(a) > 0
