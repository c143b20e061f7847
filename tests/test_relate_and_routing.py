from pyspark.sql import functions as F

from tidemark.operators.relate import attach_children, childless_parents, unmatched_children
from tidemark.operators.routing import refresh_routes, route_rows, stage_routes, unrouted_rows
from tidemark.sources.targets import Target

KEYS = ["config_id", "config_type"]


def test_attach_children_counts(spark):
    parent = spark.createDataFrame([(1, "ACE", "p1"), (2, "ACE", "p2"), (3, "ACE", "p3"), (4, None, "p4")],
                                   "config_id bigint, config_type string, name string")
    child = spark.createDataFrame([(2, "ACE", "q1"), (3, "ACE", "q1"), (3, "ACE", "q2"), (1, "ace", "q9"),
                                   (9, "ACE", "orphan"), (4, None, "nullkey")],
                                  "config_id bigint, config_type string, question string")
    out = attach_children(parent, child, KEYS)
    per = {r[0]: r[1] for r in out.groupBy("config_id").count().collect()}
    assert per == {1: 1, 2: 1, 3: 2, 4: 1}
    assert out.where("config_id = 1").first()["question"] is None
    assert out.where("config_id = 4").first()["question"] is None
    reasons = {r["question"]: r["reason"] for r in
               unmatched_children(child, parent.select(*KEYS), KEYS, "config_id").collect()}
    assert reasons == {"q9": "type_mismatch", "orphan": "no_config", "nullkey": "type_mismatch"}
    lonely = {r[0]: r[2] for r in childless_parents(parent.select(*KEYS), child.select(*KEYS), KEYS, "config_id").collect()}
    assert lonely == {1: 1, 4: 1}


ROUTES = [("Bank", "bank_timesheet"), ("US Tech/BPO", "us_tech_timesheet"), ("US CSP", "us_csp_timesheet")]


def test_route_exact_match_and_drops(spark):
    df = spark.createDataFrame([(1, "Bank"), (2, "bank"), (3, None), (4, "Bank "), (5, "US Tech/BPO")],
                               "id bigint, vertical string")
    routed = {r[1]: r[0] for r in route_rows(df, "vertical", ROUTES, ["id"]).collect()}
    assert routed == {1: "bank_timesheet", 5: "us_tech_timesheet"}
    reasons = {r[0]: r[1] for r in unrouted_rows(df, "vertical", ROUTES, ["id"]).collect()}
    assert reasons == {2: "unlisted_vertical", 3: "null_vertical", 4: "unlisted_vertical"}


def test_refresh_sorts_clears_empty_routes_and_reports_failures(spark, scratch):
    old = spark.createDataFrame([("stale", "US CSP")], "member_name string, vertical string")
    old.write.parquet(f"{scratch}/us_csp_timesheet")
    df = spark.createDataFrame([("b", "Bank"), (None, "Bank"), ("B", "Bank"), ("a", "Bank"), ("x", "US Tech/BPO"),
                                ("y", "Other")], "member_name string, vertical string")
    staged, counts, dropped = stage_routes(df, "vertical", ROUTES, ["member_name", "vertical"],
                                           folder=f"{scratch}/_stage")
    assert counts == {"bank_timesheet": 4, "us_tech_timesheet": 1, "us_csp_timesheet": 0}
    assert dropped == 1
    targets = {name: Target(f"{scratch}/{name}") for _, name in ROUTES}
    # A data source that does not exist makes this one target unwritable.
    targets["us_tech_timesheet"] = Target(f"{scratch}/us_tech_timesheet", format="no_such_format")
    report = refresh_routes(spark, staged, ROUTES, targets, ["member_name"], counts=counts)
    errors = {name: err for name, _, _, err in report}
    assert errors["bank_timesheet"] is None and errors["us_csp_timesheet"] is None
    assert errors["us_tech_timesheet"] is not None
    bank = spark.read.parquet(f"{scratch}/bank_timesheet")
    assert [r[0] for r in bank.orderBy(F.col("member_name").asc_nulls_first()).collect()] == [None, "B", "a", "b"]
    assert spark.read.parquet(f"{scratch}/us_csp_timesheet").count() == 0


def test_rebalanced_staging_holds_the_same_rows(spark, scratch):
    df = spark.createDataFrame([(i, ["Bank", "US CSP", "x", None][i % 4]) for i in range(40)], "id bigint, vertical string")
    plain, counts, dropped = stage_routes(df, "vertical", ROUTES, ["id"], folder=f"{scratch}/a")
    balanced, counts2, dropped2 = stage_routes(df, "vertical", ROUTES, ["id"], folder=f"{scratch}/b", rebalance=True)
    assert counts == counts2 and dropped == dropped2 == 20
    assert sorted(plain.collect()) == sorted(balanced.collect())


def test_large_and_small_targets_are_sorted_alike(spark, scratch):
    df = spark.createDataFrame([(f"m{i % 7}" if i % 5 else None, "Bank", i) for i in range(60)],
                               "member_name string, vertical string, n bigint")
    staged, counts, _ = stage_routes(df, "vertical", ROUTES, ["member_name", "vertical", "n"], folder=f"{scratch}/s")
    for limit, name in ((10 ** 6, "one_task"), (0, "global")):
        targets = {t: Target(f"{scratch}/{name}/{t}") for _, t in ROUTES}
        refresh_routes(spark, staged, ROUTES, targets, ["member_name"], counts=counts, single_task_rows=limit)
        got = spark.read.parquet(f"{scratch}/{name}/bank_timesheet")
        ordered = got.orderBy(F.col("member_name").asc_nulls_first(), "n").collect()
        assert sorted(got.collect(), key=str) == sorted(ordered, key=str) and len(ordered) == 60
    one = spark.read.parquet(f"{scratch}/one_task/bank_timesheet")
    assert len(one.inputFiles()) == 1
    # One small file is read as one split, in stored order: it must already be sorted.
    names = [r[0] for r in one.collect()]
    assert names == sorted(names, key=lambda v: (v is not None, v or ""))
