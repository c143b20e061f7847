"""Looking up the version that was in force on a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(instant: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def version_in_force(rows: DataFrame, versions: DataFrame, key: str, day: str, since: str,
                     rank_by: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the columns of the version of their ``key`` that was in force at the end of their ``day``.

    A version is in force from its instant ``since`` until the next one; of versions with the same
    instant the one with the greatest ``rank_by`` columns (compared in order, NULL lowest) counts. Rows
    without a version by then, or with a NULL key or day, get NULLs. Copies of versions change nothing.

    Each key and day is looked up once: the distinct days of a key's rows and the days on which a
    version began make one short sequence, through which the latest version is carried. Its length is
    bounded by the calendar. The result meets the rows in an equality join, so pairs of rows and
    versions are never built and a key with very many rows can be split over tasks.
    """
    extra = [c for c in versions.columns if c not in (key, since, *rank_by)]
    packed = F.struct(since, *rank_by, *extra)
    began = (versions.select(F.col(key).alias("_key"), utc_day(since).alias("_day"), packed.alias("_version"))
             .groupBy("_key", "_day").agg(F.max("_version").alias("_version")))
    asked = rows.select(F.col(key).alias("_key"), F.col(day).alias("_day")).distinct()
    carried = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    by_day = (began.unionByName(asked, allowMissingColumns=True).groupBy("_key", "_day").agg(F.max("_version").alias("_version"))
              .withColumn("_version", F.last("_version", ignorenulls=True).over(carried)))
    found = rows.join(by_day, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left")
    return found.select(*rows.columns, *(F.col(f"_version.{c}").alias(c) for c in (since, *rank_by, *extra)))
