"""Routing rows of one table to several targets by the value of a column.

Routes are configuration: an ordered list of (value, target name) pairs matched exactly
(case-sensitive, untrimmed; NULL never matches). The label is a ``CASE`` expression built from
the routes, so routing is a projection inside the scan's code-generated stage: no join, no
broadcast and no shuffle. That suits route lists of configuration size (a handful to a few
dozen entries); a list of thousands would be better joined as a broadcast table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_label
from tidemark.session import describe
from tidemark.sources.targets import Target, replace_table, stage

Routes = Sequence[tuple[str, str]]


def route_label(key: str | Column, routes: Routes) -> Column:
    """The target name for the key's value, or NULL when no route matches."""
    k = F.col(key) if isinstance(key, str) else key
    expr = None
    for value, target in routes:
        expr = (F.when(k == F.lit(value), F.lit(target)) if expr is None
                else expr.when(k == F.lit(value), F.lit(target)))
    return expr if expr is not None else F.lit(None).cast("string")


def route_rows(df: DataFrame, key: str, routes: Routes, columns: Sequence[str] | None = None,
               label: str = "target_table") -> DataFrame:
    """Rows whose ``key`` matches a route, labelled with the route's target, as
    (``label``, *columns). Rows with a NULL or unlisted key are dropped."""
    cols = list(columns) if columns is not None else df.columns
    return df.select(route_label(key, routes).alias(label), *cols).where(F.col(label).isNotNull())


def unrouted_rows(df: DataFrame, key: str, routes: Routes, columns: Sequence[str],
                  reasons: tuple[str, str] = ("null_vertical", "unlisted_vertical")) -> DataFrame:
    """The rows :func:`route_rows` drops, with ``reason``: ``reasons[0]`` for a NULL key,
    ``reasons[1]`` for a value that no route lists."""
    values = [v for v, _ in routes]
    k = F.col(key)
    return (df.where(k.isNull() | ~k.isin(values))
            .select(*columns, F.when(k.isNull(), F.lit(reasons[0])).otherwise(F.lit(reasons[1])).alias("reason")))


def near_misses(df: DataFrame, key: str, routes: Routes) -> DataFrame:
    """Distinct key values that are not a route value but equal one after trimming surrounding
    white space and ignoring case: (raw, route value, target, rows).

    Counting happens first (one row per distinct raw value, partially aggregated before the
    shuffle); matching the few distinct values against the routes is then a projection.
    """
    values = [v for v, _ in routes]
    counts = df.where(F.col(key).isNotNull() & ~F.col(key).isin(values)).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"))
    folded = normalize_label(key)
    route_value = None
    for value, _ in routes:
        test = folded == F.lit(value.upper())
        route_value = F.when(test, F.lit(value)) if route_value is None else route_value.when(test, F.lit(value))
    return (counts.select(F.col(key).alias("raw_vertical"), route_value.alias("route_vertical"), "n_rows")
            .where(F.col("route_vertical").isNotNull())
            .select("raw_vertical", "route_vertical",
                    route_label("route_vertical", routes).alias("target_table"), "n_rows"))


def stage_routes(df: DataFrame, key: str, routes: Routes, columns: Sequence[str], folder: str | None = None,
                 label: str = "target_table", rebalance: bool = False) -> tuple[DataFrame, dict[str, int], int]:
    """Route once and write the routed rows to shared storage, split into one folder per target.

    The source is read a single time for all targets. Row counts per target and the number of
    dropped rows are collected by an observation on that same pass (no extra job). Returns the
    staged frame (read back with the declared schema, so a target with no rows still reads as
    empty), the per-target counts and the dropped count. Target names, not key values, name the
    folders, so a value containing ``/`` does not add a level.

    By default the staging write does not shuffle: each scan task writes one file per target it
    saw, so a large input yields up to (tasks x targets) files. ``rebalance`` adds one shuffle
    (Spark's ``REBALANCE`` hint on the target column) so that adaptive execution writes files of
    the advisory size, splitting a large target over several tasks; worth it when the staged
    data is read many times, not for a single refresh.
    """
    labelled = df.select(route_label(key, routes).alias(label), *columns)
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("n_input"), F.count_if(F.col(label).isNull()).alias("n_dropped")]
    targets = [t for _, t in routes]
    metrics += [F.count_if(F.col(label) == F.lit(t)).alias(f"n_{i}") for i, t in enumerate(targets)]
    describe(df.sparkSession, "stage routed rows")
    observed = labelled.observe(obs, *metrics).where(F.col(label).isNotNull())
    if rebalance:
        observed = observed.hint("rebalance", label)
    staged = stage(observed, "routes", partition_by=[label], folder=folder)
    got = obs.get
    counts = {t: int(got[f"n_{i}"]) for i, t in enumerate(targets)}
    return staged, counts, int(got["n_dropped"])


# Targets with at most this many rows are sorted by one task into one file; larger ones get a
# global sort over range partitions.
SINGLE_TASK_SORT_ROWS = 1_000_000


def refresh_routes(spark: SparkSession, staged: DataFrame, routes: Routes, targets: Mapping[str, Target],
                   order_by: Sequence[str] = (), label: str = "target_table",
                   counts: Mapping[str, int] | None = None,
                   parallelism: int = 8,
                   single_task_rows: int = SINGLE_TASK_SORT_ROWS) -> list[tuple[str, str, int | None, str | None]]:
    """Replace every configured target with its staged rows, sorted by ``order_by`` (ascending,
    NULLs first), even a target that gets no rows.

    Each target reads only its own staged folder (partition pruning). A hash of the row
    follows ``order_by``: ties may come in any order, and it lets the range partitioner split one
    very frequent ``order_by`` value over several tasks while its samples stay narrow. When
    ``counts`` (from the staging pass) show a target has at most ``single_task_rows`` rows, one
    task sorts it into one file instead, which skips the range partitioner's sampling job; the
    size is checked before that path is taken. Targets are replaced concurrently, up to
    ``parallelism`` Spark jobs at a time, so small targets do not wait behind large ones. A failure is recorded and the remaining targets still load. Returns
    one (target, route value, rows, error) tuple per route, in route order.
    """
    from concurrent.futures import ThreadPoolExecutor

    def replace_one(value: str, name: str):
        describe(spark, f"replace {name}")
        n = counts[name] if counts is not None else None
        rows = staged.where(F.col(label) == F.lit(name)).drop(label)
        if order_by:
            sort_keys = [*(F.col(c).asc_nulls_first() for c in order_by), F.xxhash64(*rows.columns)]
            if n is not None and n <= single_task_rows:
                rows = rows.coalesce(1).sortWithinPartitions(*sort_keys)
            else:
                rows = rows.orderBy(*sort_keys)
        try:
            replace_table(rows, targets[name])
            return (name, value, n, None)
        except Exception as err:
            return (name, value, n, f"{type(err).__name__}: {err}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(routes)))) as pool:
        futures = [pool.submit(replace_one, value, name) for value, name in routes]
        return [f.result() for f in futures]
