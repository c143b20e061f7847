"""The load instant stamped on appended rows."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Time zone of the load clock. It only labels the instant: the stored value is the same moment
# whatever zone the session displays it in.
LOAD_CLOCK_ZONE = "Asia/Kolkata"


def load_instant(at: dt.datetime | str | None = None) -> dt.datetime:
    """A timezone-aware instant: ``at`` itself, parsed from ISO text, or now on the load clock."""
    if at is None:
        return dt.datetime.now(ZoneInfo(LOAD_CLOCK_ZONE))
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at.replace("Z", "+00:00"))
    if at.tzinfo is None:
        raise ValueError("a load instant needs a time zone; naive datetimes are ambiguous")
    return at


def with_load_time(df: DataFrame, name: str = "insert_date", at=None) -> DataFrame:
    """Add one timestamp column holding the same instant on every row.

    The instant is fixed in the Python process while the plan is built, so every task of the
    load, and a retried task, stamps the same value.
    """
    instant = load_instant(at).astimezone(dt.timezone.utc)
    return df.withColumn(name, F.lit(instant).cast("timestamp"))
