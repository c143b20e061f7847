"""Hours written as text, read as exact numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One to nine ASCII digits, optionally a point and one to four more.
HOURS = r"^[0-9]{1,9}(\.[0-9]{1,4})?\z"
SUM_TYPE = "decimal(38,4)"


def hours_value(c: str | Column) -> Column:
    """The number that an hours text names once outer spaces are removed; NULL for any other text
    (signs, thousands separators, empty, ``n/a``)."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(HOURS), text.cast("decimal(13,4)")).cast(SUM_TYPE)


def hours_sum(c: str | Column, empty: int | None = 0) -> Column:
    """Exact sum of the hours texts that can be read; ``empty`` if there are none."""
    total = F.sum(hours_value(c))
    return (total if empty is None else F.coalesce(total, F.lit(empty))).cast(SUM_TYPE)
