"""The four history loads with a journal, so that a run which was stopped can be finished exactly."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.loadtime import load_instant
from tidemark.operators.changes import new_rows
from tidemark.operators.schema import require_schema
from tidemark.plans import ace, members, project_time, scorecard
from tidemark.plans.declarations import (
    ACE_SHA,
    CONFIG_COLUMNS,
    MEMBER_COLUMNS,
    MEMBER_SHA,
    PROJECT_TIME_COLUMNS,
    PROJECT_TIME_SHA,
    QUESTION_COLUMNS,
    SCORECARD_COLUMNS,
    SCORECARD_SHA,
)
from tidemark.sources.journal import AppendJournal
from tidemark.sources.targets import Target, append_table, read_target


def _ace_rows(table: Callable[[str], DataFrame]) -> DataFrame:
    return ace.flatten(require_schema(table("configurations"), CONFIG_COLUMNS, "configurations"),
                       require_schema(table("configuration_questions"), QUESTION_COLUMNS, "configuration_questions"))


# Per growing target: the column of its fingerprints, and the rows that its load offers.
SOURCES: dict[str, tuple[str, Callable[[Callable[[str], DataFrame]], DataFrame]]] = {
    "Project_time_Data": (PROJECT_TIME_SHA, lambda table: project_time.mapped(
        require_schema(table("project_time"), PROJECT_TIME_COLUMNS, "project_time"))),
    "memberlist": (MEMBER_SHA, lambda table: members.mapped(require_schema(table("member_list"), MEMBER_COLUMNS, "member_list"))),
    "project_scorecard_report": (SCORECARD_SHA, lambda table: scorecard.mapped(
        require_schema(table("project_scorecard"), SCORECARD_COLUMNS, "project_scorecard"))),
    "ace": (ACE_SHA, _ace_rows),
}


def load_histories(spark: SparkSession, table: Callable[[str], DataFrame], targets: Mapping[str, Target],
                   journal: AppendJournal, at=None,
                   write: Callable[[DataFrame, Target], None] = append_table) -> dict[str, Exception]:
    """Run the loads of ``targets`` (names as in ``SOURCES``) over the source tables that ``table`` gives.

    A load first finishes the append that its last run began, if it was stopped, and then appends the
    rows whose fingerprint the target lacks. Every load is tried; returns the errors by target. ``write``
    appends to a target.
    """
    at, errors = load_instant(at), {}
    for name, target in targets.items():
        sha, offered = SOURCES[name]
        try:
            rows = offered(table)
            journal.finish(name, target)
            journal.append(name, new_rows(rows, read_target(spark, target, [sha]), sha, at), target, at, write)
        except Exception as err:
            errors[name] = err
    return errors
