"""Sources and sinks: raw tables, history and snapshot targets, marks and landed files."""

from tidemark.sources.files import land_files
from tidemark.sources.marks import MarkStore, process_new_files, read_incremental
from tidemark.sources.tables import RawTables, read_jdbc, read_table
from tidemark.sources.targets import (
    Target,
    TargetUnavailable,
    append_table,
    create_bucketed_table,
    read_target,
    replace_table,
    stage,
    target_exists,
)

__all__ = [
    "land_files",
    "MarkStore",
    "process_new_files",
    "read_incremental",
    "RawTables",
    "read_jdbc",
    "read_table",
    "Target",
    "TargetUnavailable",
    "append_table",
    "create_bucketed_table",
    "read_target",
    "replace_table",
    "stage",
    "target_exists",
]
