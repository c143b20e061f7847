"""The nightly run on catalog tables."""

import uuid

import pytest

from tidemark.__main__ import main
from tidemark.plans import nightly
from tidemark.plans.declarations import TIMESHEET_COLUMNS, TIMESHEET_REPORT_COLUMNS, VERTICAL_ROUTES

SOURCES = ["project_time", "member_list", "project_scorecard", "configurations", "configuration_questions", "timesheet_entries"]
HISTORIES = {"Project_time_Data": "project_time_history", "memberlist": "member_list_history",
             "project_scorecard_report": "project_scorecard_history", "ace": "ace_config_history"}
AT = "2024-01-01T00:00:00Z"


@pytest.fixture
def schemas(spark, data_root):
    """Catalog schemas of source tables and of targets, as earlier runs left them."""
    raw, reporting = (f"{kind}_{uuid.uuid4().hex[:8]}" for kind in ("raw", "reporting"))
    folder = data_root / "sf0.001"
    for name in (raw, reporting):
        spark.sql(f"CREATE SCHEMA {name}")
    for name in SOURCES:
        spark.read.parquet(f"{folder}/{name}.parquet").write.saveAsTable(f"{raw}.{name}")
    for name, history in HISTORIES.items():
        spark.read.parquet(f"{folder}/{history}.parquet").write.saveAsTable(f"{reporting}.{name}")
    types = dict(TIMESHEET_COLUMNS)
    for _, name in VERTICAL_ROUTES:
        spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in TIMESHEET_REPORT_COLUMNS)).write.saveAsTable(f"{reporting}.{name}")
    return raw, reporting


def told(report):
    return {r.target_table: r for r in report.collect()}


def test_second_run_adds_nothing_to_the_histories(spark, schemas):
    raw, reporting = schemas
    before = {name: spark.table(f"{reporting}.{name}").count() for name in HISTORIES}
    first = told(nightly.run_all(spark, raw, reporting, AT))
    assert set(first) == {*HISTORIES, *(name for _, name in VERTICAL_ROUTES)}
    assert all(first[name].rows_after == before[name] + first[name].rows_written > before[name] for name in HISTORIES)
    second = told(nightly.run_all(spark, raw, reporting, "2024-01-02T00:00:00Z"))
    for name, row in second.items():
        assert row.error is None
        assert row.rows_after == first[name].rows_after
        assert row.rows_written == (0 if name in HISTORIES else row.rows_after)


def test_a_broken_source_and_target_leave_the_others_loaded(spark, schemas, capsys):
    raw, reporting = schemas
    spark.table(f"{raw}.member_list").drop("title").write.saveAsTable(f"{raw}.cut")
    spark.sql(f"DROP TABLE {raw}.member_list")
    spark.sql(f"ALTER TABLE {raw}.cut RENAME TO {raw}.member_list")
    spark.sql(f"DROP TABLE {reporting}.bank_timesheet")
    spark.sql(f"CREATE VIEW {reporting}.bank_timesheet AS SELECT 1 AS x")
    with pytest.raises(nightly.LoadsFailed, match="title") as caught:
        nightly.run_all(spark, raw, reporting, AT)
    rows = told(caught.value.report)
    assert len(rows) == 12
    assert main(["nightly", "--sources", raw, "--targets", reporting, "--at", AT]) == 1
    assert '"failed": 2' in capsys.readouterr().out
    failed = {name for name, row in rows.items() if row.error}
    assert failed == {"memberlist", "bank_timesheet"}
    assert all((row.rows_written is None) == (name in failed) for name, row in rows.items())
    assert rows["Project_time_Data"].rows_written > 0 and rows["soc_iso_timesheet"].rows_written > 0
