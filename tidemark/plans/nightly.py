"""All table loads in one run, with sources and targets found by their catalog names.

Every load is tried, whatever happens to the others. A source that lacks a declared column or has it
in another type stops the load that reads it before anything is written. The report has one row per
target table; the caller also gets an error when a target failed, once all were tried.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import ace, members, project_time, scorecard, timesheets
from tidemark.plans.declarations import VERTICAL_ROUTES
from tidemark.sources.tables import read_table
from tidemark.sources.targets import Target

# Growing targets, each with the load that appends to it.
LOADS: dict[str, Callable] = {
    "Project_time_Data": lambda spark, table, target, at: project_time.load(spark, table("project_time"), target, at),
    "memberlist": lambda spark, table, target, at: members.load(spark, table("member_list"), target, at),
    "project_scorecard_report": lambda spark, table, target, at: scorecard.load(spark, table("project_scorecard"), target, at),
    "ace": lambda spark, table, target, at: ace.load(spark, table("configurations"), table("configuration_questions"), target, at),
}
REPORT = "target_table string, rows_written long, rows_after long, error string"


class LoadsFailed(RuntimeError):
    """Some targets were not loaded; ``report`` has a row for every target."""

    def __init__(self, report: DataFrame, failed: dict[str, str]):
        super().__init__(f"targets not loaded: {failed}")
        self.report = report


def run_all(spark: SparkSession, sources: str, targets: str, at=None, parallelism: int = 4) -> DataFrame:
    """Load the tables of the catalog schema ``targets`` from those of the schema ``sources``.

    Returns per target the rows written, the rows it holds now and the error. Raises
    :class:`LoadsFailed`, which carries the same report, if any target failed.
    """
    table = lambda name: read_table(spark, f"{sources}.{name}")
    target = lambda name: Target(f"{targets}.{name}", "table")
    message = lambda err: f"{type(err).__name__}: {err}".strip()

    def told(name: str, written: int | None, error: str | None) -> tuple:
        try:
            return name, written, table_rows(target(name)), error
        except Exception as err:
            return name, None, None, error or message(err)

    def table_rows(of: Target) -> int:
        spark.catalog.refreshTable(of.location)
        return spark.table(of.location).count()

    def grow(name: str) -> list[tuple]:
        try:
            return [told(name, LOADS[name](spark, table, target(name), at).count(), None)]
        except Exception as err:
            return [told(name, None, message(err))]

    def refresh(_: str) -> list[tuple]:
        places = {name: target(name) for _, name in VERTICAL_ROUTES}
        try:
            _, report = timesheets.refresh(spark, table("timesheet_entries"), places)
        except Exception as err:
            return [told(name, None, message(err)) for name in places]
        return [told(r["target_table"], None if r["error"] else r["n_rows"], r["error"])
                for r in report.filter("target_table is not null").collect()]

    with ThreadPoolExecutor(parallelism) as pool:
        rows = [row for part in pool.map(lambda job: job[0](job[1]), [(refresh, ""), *((grow, name) for name in LOADS)])
                for row in part]
    report = spark.createDataFrame(rows, REPORT)
    if failed := {name: error for name, _, _, error in rows if error}:
        raise LoadsFailed(report, failed)
    return report
