import datetime as dt

from tidemark.operators.history import change_steps, column_changes, latest_version, version_intervals


def ts(day):
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def test_intervals_with_versions_starting_together(spark):
    rows = [("m", "A", ts(1)), ("m", "A", ts(5)), ("m", "B", ts(1)), ("m", "C", ts(2)), ("m", "D", ts(3)),
            ("n", "X", ts(4))]
    df = spark.createDataFrame(rows, "who string, sha string, at timestamp")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in version_intervals(df, "who", "sha", "at").collect()}
    day = lambda t: None if t is None else t.day
    assert {k: (day(a), day(b), n) for k, (a, b, n) in got.items()} == {
        ("m", "A"): (1, 2, 2), ("m", "B"): (1, 2, 1), ("m", "C"): (2, 3, 1), ("m", "D"): (3, None, 1),
        ("n", "X"): (4, None, 1)}


def test_latest_version_ties_and_counts(spark):
    rows = [(1, ts(1), "a", "x"), (1, ts(2), "b", "y"), (1, ts(2), "c", "z"), (1, ts(2), "c", "z"), (2, ts(1), "a", None)]
    df = spark.createDataFrame(rows, "id bigint, at timestamp, sha string, v string")
    got = {r["id"]: (r["sha"], r["v"], r["n_versions"]) for r in
           latest_version(df, ["id"], ["at", "sha"], count_distinct="sha").collect()}
    assert got == {1: ("c", "z", 3), 2: ("a", None, 1)}


def test_change_steps_first_step_and_changes_only(spark):
    rows = [(1, ts(1), "a", "open"), (1, ts(2), "b", "open"), (1, ts(3), "c", None), (1, ts(3), "d", "closed"),
            (1, ts(4), "e", "closed")]
    df = spark.createDataFrame(rows, "id bigint, at timestamp, sha string, status string")
    got = [(r[1].day, r[2], r[3]) for r in change_steps(df, "id", "at", "sha", "status").orderBy("at").collect()]
    assert got == [(1, None, "open"), (3, "open", "closed")]


def test_column_changes_null_aware(spark):
    cur = spark.createDataFrame([(1, "a", None, 5), (2, "b", "x", 6)], "id bigint, s string, t string, n bigint")
    old = spark.createDataFrame([(1, "a", "was", 5), (2, "B", "x", 7)], "id bigint, s string, t string, n bigint")
    got = sorted(tuple(r) for r in column_changes(cur, old, "id", ["s", "t", "n"]).collect())
    assert got == [(1, "t", "was", None), (2, "n", "7", "6"), (2, "s", "B", "b")]


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 4), st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.sampled_from(["x", "y"]))), min_size=1, max_size=30),
       st.integers(1, 7))
def test_latest_version_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(k, ts(d), s, v) for k, d, s, v in rows], "id bigint, at timestamp, sha string, v string")
    a = latest_version(df, ["id"], ["at", "sha"], count_distinct="sha").collect()
    b = latest_version(df.repartition(parts), ["id"], ["at", "sha"], count_distinct="sha").collect()
    assert sorted(a) == sorted(b)
    # Brute force: greatest (at, sha, v) per id, NULL smallest.
    best = {}
    for k, d, s, v in rows:
        key = (d, s, (v is not None, v or ""))
        if k not in best or key > best[k][0]:
            best[k] = (key, (d, s, v))
    assert {r["id"]: (r["at"].astimezone(dt.timezone.utc).day, r["sha"], r["v"]) for r in a} == {k: t for k, (_, t) in best.items()}
