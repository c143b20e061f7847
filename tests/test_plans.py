"""Checks on physical plans: what the scans read and where evaluation happens."""

import contextlib
import io

import pytest

from tidemark.plans import ace, members, project_time, scorecard, timesheets
from tidemark.sources.tables import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_history_side_reads_only_the_fingerprint(spark, data_root):
    t = RawTables(spark, str(data_root / "sf0.001"))
    cases = [
        (project_time.new_project_time_rows(t("project_time"), t("project_time_history"), project_time.DEFAULT_AT),
         "struct<Project_time_Data_sha:string>"),
        (members.new_member_rows(t("member_list"), t("member_list_history"), members.DEFAULT_AT),
         "struct<memberlist_sha:string>"),
        (scorecard.new_scorecard_rows(t("project_scorecard"), t("project_scorecard_history"), scorecard.DEFAULT_AT),
         "struct<project_scorecard_sha:string>"),
        (ace.new_ace_rows(t("configurations"), t("configuration_questions"), t("ace_config_history"), ace.DEFAULT_AT),
         "struct<ace_config_sha:string>"),
    ]
    for df, schema in cases:
        assert f"ReadSchema: {schema}\n" in plan_text(df)


def test_type_filter_reaches_both_scans(spark, data_root):
    t = RawTables(spark, str(data_root / "sf0.001"))
    text = plan_text(ace.flatten(t("configurations"), t("configuration_questions")))
    assert text.count("EqualTo(config_type,ACE)") >= 2


def test_routing_is_a_projection(spark, data_root):
    df = timesheets.route_timesheet_rows(spark, str(data_root / "sf0.001"))
    text = plan_text(df)
    assert "Exchange" not in text and "Join" not in text


def test_small_batch_probes_the_history_without_shuffling_it(spark, data_root):
    from tidemark.operators.changes import probed_new_rows

    t = RawTables(spark, str(data_root / "sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        delta = probed_new_rows(project_time.mapped(t("project_time")), t("project_time_history"),
                                "Project_time_Data_sha", project_time.DEFAULT_AT)
        text = plan_text(delta)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in text
    assert "LeftSemi" in text and "LeftAnti" in text and text.count("BroadcastExchange") >= 2
