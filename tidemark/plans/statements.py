"""Reference SQL: each query's result stated in plain SQL over the raw tables.

One file per query in ``sql/``, named for the query it states. They are written for DuckDB with
each raw table registered as a view under its own name, and serve as an independent statement
of what the Spark jobs must return.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
