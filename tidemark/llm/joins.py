"""Joins against tables whose size is known only after they are computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast copy of this many narrow rows takes some tens of megabytes on every executor.
BROADCAST_ROWS = 400_000


def sized(table: DataFrame, rows: int) -> DataFrame:
    """``table`` for use as a join's right side: broadcast when its counted ``rows`` are few.

    Beyond the bound Spark shuffles both sides and splits skewed keys; the result is the same.
    """
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def settled(table: DataFrame) -> tuple[DataFrame, int]:
    """``table`` computed once into the shared checkpoint folder, and its number of rows."""
    table = table.checkpoint()
    return table, table.count()
