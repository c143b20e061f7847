"""Reading append-only history targets: latest versions, validity intervals, change steps,
load volumes and duplicate fingerprints.

Per-key "latest row" picks are aggregations of a struct ordered by the ranking columns, so each
task reduces its own rows before the shuffle and a key holding a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], rank_by: Sequence[str],
                   count_distinct: str | None = None, count_name: str = "n_versions",
                   count_rows: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``rank_by`` values (compared in order), with
    all columns unchanged and in place. Rows equal in every column count once; among rows tied
    on ``rank_by`` that still differ, the pick is deterministic (greatest remaining columns).

    ``count_distinct`` adds ``count_name``: the number of distinct values of that column per key;
    ``count_rows`` adds a column of that name counting the key's rows.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c not in rank_by]
    packed = F.struct(*[F.col(c) for c in rank_by], *[F.col(c) for c in others])
    aggs = [F.max(packed).alias("_best")]
    if count_distinct is not None:
        aggs.append(F.count_distinct(count_distinct).alias(count_name))
    if count_rows is not None:
        aggs.append(F.count(F.lit(1)).alias(count_rows))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns]
    if count_distinct is not None:
        cols.append(F.col(count_name).cast("bigint"))
    if count_rows is not None:
        cols.append(F.col(count_rows).cast("bigint"))
    return out.select(*cols)


def first_version(df: DataFrame, keys: Sequence[str], rank_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the least ``rank_by`` values; all columns in place."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c not in rank_by]
    packed = F.struct(*[F.col(c) for c in rank_by], *[F.col(c) for c in others])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"), F.count(F.lit(1)).alias("_n"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns], "_n")


def version_intervals(df: DataFrame, entity: str, version: str, time_col: str) -> DataFrame:
    """Validity intervals of the versions of each entity.

    A version is a distinct (entity, version) pair; ``valid_from`` is its least ``time_col``;
    ``valid_to`` is the next greater ``valid_from`` among the entity's versions (NULL for the
    latest), so versions starting together end together; ``n_rows`` counts stored copies.

    Rows are first reduced to one per version (partial aggregation before the shuffle). The
    window then sees only versions, one entity per group: ordered by start descending, the
    least start among the strictly later versions is a running minimum over a frame that only
    grows, which Spark evaluates in one pass through a spillable buffer.
    """
    versions = df.groupBy(entity, version).agg(
        F.min(time_col).alias("valid_from"), F.count(F.lit(1)).alias("n_rows"))
    start = F.unix_micros("valid_from")
    later = (Window.partitionBy(entity).orderBy(start.desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    return versions.select(entity, version, "valid_from", F.min("valid_from").over(later).alias("valid_to"),
                           F.col("n_rows").cast("bigint"))


def change_steps(df: DataFrame, entity: str, time_col: str, tie_break: str, value: str) -> DataFrame:
    """Steps where ``value`` changes over time for each entity.

    Rows sharing (entity, time) form one step, represented by the row with the greatest
    ``tie_break``. Returns (entity, time, old value, new value) for each entity's first step and
    for every step whose value differs from the previous step's (NULL-aware).
    """
    steps = df.groupBy(entity, time_col).agg(
        F.max(F.struct(F.col(tie_break), F.col(value))).alias("_s"))
    steps = steps.select(entity, time_col, F.col(f"_s.{value}").alias("new_value"))
    w = Window.partitionBy(entity).orderBy(time_col)
    steps = steps.withColumn("old_value", F.lag("new_value").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1)
    return (steps.where(F.col("_first") | ~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(entity, time_col, "old_value", "new_value"))


def column_changes(current: DataFrame, stored: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, column_name, old_value, new_value) for each column whose value differs, NULL-aware,
    between a current row and the stored row with the same key. Values are shown as text.

    The join is one-to-one on the key (``stored`` must already hold one row per key); unpivoting
    happens after it, per joined row.
    """
    cur = current.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    old = stored.select(key, *[F.col(c).alias(f"_old_{c}") for c in columns])
    joined = cur.join(old, key, "inner")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"_old_{c}").cast("string").alias("old_value"),
                 F.col(f"_new_{c}").cast("string").alias("new_value"),
                 (~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))).alias("_diff"))
        for c in columns])
    # Explode, then filter: both stay in generated code (a lambda over the array would not).
    return (joined.select(key, F.explode(cells).alias("_c")).where(F.col("_c._diff"))
            .select(key, "_c.column_name", "_c.old_value", "_c.new_value"))


def load_sizes(df: DataFrame, time_col: str, hash_col: str) -> DataFrame:
    """Rows and distinct fingerprints appended by each load (one load per distinct instant)."""
    return df.groupBy(time_col).agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count_distinct(hash_col).alias("n_distinct_sha"))


def repeated_keys(df: DataFrame, hash_col: str, time_col: str) -> DataFrame:
    """Fingerprints stored in two or more rows: (sha, rows, distinct load instants)."""
    return (df.groupBy(hash_col).agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_distinct(time_col).alias("n_loads"))
            .where(F.col("n_rows") >= 2))

