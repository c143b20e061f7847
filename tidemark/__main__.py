"""Run the jobs from the command line.

    python -m tidemark load project_time --source-dir RAW --target HISTORY
    spark-submit --py-files tidemark.zip --conf spark.checkpoint.dir=SHARED \\
        tidemark/__main__.py load project_time --source-dir RAW --target HISTORY

Subcommands: ``load`` (incremental history loads), ``refresh-timesheets`` (the eight vertical
tables), ``nightly`` (all loads, by catalog name), ``land-files`` (copy the files of a manifest
table) and ``report`` (any report over a raw folder, written to a table). Each prints one JSON line
describing what it did.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tidemark.plans import ace, histories, members, nightly, project_time, quality, scorecard, timesheets
from tidemark.session import release_work_folders
from tidemark.sources.files import land_files
from tidemark.sources.tables import RawTables
from tidemark.sources.targets import Target, replace_table

LOADS = {
    "project_time": lambda spark, t, target, at: project_time.load(spark, t("project_time"), target, at),
    "members": lambda spark, t, target, at: members.load(spark, t("member_list"), target, at),
    "scorecard": lambda spark, t, target, at: scorecard.load(spark, t("project_scorecard"), target, at),
    "ace": lambda spark, t, target, at: ace.load(spark, t("configurations"), t("configuration_questions"),
                                                 target, at),
    "ace_as_written": lambda spark, t, target, at: ace.load(spark, t("configurations"),
                                                            t("configuration_questions"), target, at,
                                                            only_new=False),
}

REPORTS = {
    f.__name__: f
    for f in (
        ace.attach_questions_all_types, ace.orphan_questions, ace.configs_without_questions,
        ace.config_type_variants, members.departed_members, members.member_history_intervals,
        members.current_members_from_history, members.member_column_changes,
        histories.history_load_sizes, histories.history_duplicate_hashes,
        histories.verify_history_fingerprints, project_time.fingerprint_project_time,
        project_time.vanished_project_time_rows, project_time.bookmark_gap_project_time,
        project_time.estimate_new_project_time_rows, project_time.fingerprint_collisions,
        project_time.batch_duplicate_rows, project_time.pending_project_time_by_project,
        scorecard.current_scorecard_from_history, scorecard.vanished_scorecard_rows,
        scorecard.scorecard_status_timeline, scorecard.scorecard_column_changes,
        scorecard.nonstandard_scorecard_dates, timesheets.route_timesheet_rows,
        timesheets.latest_timesheet_entries, timesheets.vertical_near_misses,
        timesheets.unknown_timesheet_members, timesheets.split_custom_field_types,
        timesheets.timesheet_corrections, timesheets.inactive_member_timesheets,
        timesheets.late_timesheet_entries, quality.source_schema_check, quality.invalid_hours_values,
    )
}


def _target(location: str, fmt: str) -> Target:
    return Target(location, fmt)


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run one job and print what it did; nonzero exit if copies failed."""
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("load", help="append new rows to a history target")
    p.add_argument("job", choices=sorted(LOADS))
    p.add_argument("--source-dir", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--format", default="parquet", help="parquet, orc, table, ...")
    p.add_argument("--at", default=None, help="load instant, ISO 8601 with zone (default: now)")

    p = sub.add_parser("refresh-timesheets", help="replace the eight vertical timesheet tables")
    p.add_argument("--source-dir", required=True)
    p.add_argument("--targets-root", required=True, help="folder (or database) holding the tables")
    p.add_argument("--format", default="parquet")

    p = sub.add_parser("nightly", help="run all table loads between two catalog schemas")
    p.add_argument("--sources", required=True, help="catalog schema of the raw tables")
    p.add_argument("--targets", required=True, help="catalog schema of the reporting tables")
    p.add_argument("--at", default=None, help="load instant, ISO 8601 with zone (default: now)")

    p = sub.add_parser("land-files", help="copy the files listed in a manifest table")
    p.add_argument("--manifest", required=True, help="Parquet table with source_uri and dest_uri")
    p.add_argument("--receipts", required=True, help="where to write one receipt per file")

    p = sub.add_parser("report", help="write one report over a raw folder to a table")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--source-dir", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="parquet")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark {args.command}").getOrCreate()

    if args.command == "load":
        tables = RawTables(spark, args.source_dir)
        delta = LOADS[args.job](spark, tables, _target(args.target, args.format), args.at)
        result = {"job": args.job, "appended": delta.count()}
    elif args.command == "refresh-timesheets":
        root = _target(args.targets_root, args.format)
        _, report = timesheets.refresh(spark, RawTables(spark, args.source_dir)("timesheet_entries"),
                                       timesheets.vertical_targets(root))
        result = {"targets": [r.asDict() for r in report.collect()], "failed": len(timesheets.failed_targets(report))}
    elif args.command == "nightly":
        try:
            report = nightly.run_all(spark, args.sources, args.targets, args.at)
        except nightly.LoadsFailed as err:
            report = err.report
        rows = [r.asDict() for r in report.collect()]
        result = {"targets": rows, "failed": sum(r["error"] is not None for r in rows)}
    elif args.command == "land-files":
        receipts = land_files(spark.read.parquet(args.manifest))
        receipts.write.mode("overwrite").parquet(args.receipts)
        failed = receipts.where("error IS NOT NULL").count()
        result = {"files": receipts.count(), "failed": failed}
    else:
        out = REPORTS[args.name](spark, args.source_dir)
        replace_table(out, _target(args.out, args.format))
        result = {"report": args.name, "rows": spark.read.format(args.format).load(args.out).count()
                  if args.format not in ("table", "jdbc") else None}
    print(json.dumps(result, default=str))
    release_work_folders()
    return 1 if result.get("failed") else 0


if __name__ == "__main__":
    sys.exit(main())
