"""Reusable DataFrame operators: schema mapping, change capture, flattening, routing, history."""

from tidemark.operators.changes import anti_join, append_new_rows, new_rows, with_fingerprint
from tidemark.operators.history import (
    change_steps,
    column_changes,
    first_version,
    latest_version,
    load_sizes,
    repeated_keys,
    version_intervals,
)
from tidemark.operators.relate import attach_children, childless_parents, unmatched_children
from tidemark.operators.routing import (
    near_misses,
    refresh_routes,
    route_label,
    route_rows,
    stage_routes,
    unrouted_rows,
)
from tidemark.operators.schema import apply_mapping, require_schema, resolve_choice, schema_report

__all__ = [
    "anti_join",
    "append_new_rows",
    "new_rows",
    "with_fingerprint",
    "change_steps",
    "column_changes",
    "first_version",
    "latest_version",
    "load_sizes",
    "repeated_keys",
    "version_intervals",
    "attach_children",
    "childless_parents",
    "unmatched_children",
    "near_misses",
    "refresh_routes",
    "route_label",
    "route_rows",
    "stage_routes",
    "unrouted_rows",
    "apply_mapping",
    "require_schema",
    "resolve_choice",
    "schema_report",
]
