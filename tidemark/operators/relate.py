"""Parent/child flattening and the audits of what it leaves out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_children(parent: DataFrame, child: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left outer equi-join: one row per matching child, or one row with NULL child columns.

    Children with no parent vanish and NULL keys never match. The key columns come first,
    followed by the remaining parent and then child columns.

    It is written as an inner join (matched rows) plus an anti join against the child
    keys (parents with no child), which is the same result as a left outer join. The reason is
    skew: when one parent has a large share of all children, adaptive execution can split the
    skewed partition of an inner join on either side, but a left outer join only on the parent
    side, which is not the large one.
    """
    keys = list(keys)
    matched = parent.join(child, keys, "inner")
    lonely = parent.join(child.select(*keys), keys, "left_anti")
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in child.schema.fields if f.name not in keys]
    return matched.unionByName(lonely.select(*lonely.columns, *extra))


def unmatched_children(child: DataFrame, parent: DataFrame, keys: Sequence[str], id_key: str,
                       reasons: tuple[str, str] = ("no_config", "type_mismatch")) -> DataFrame:
    """Children the flattening drops, with ``reason``.

    ``reasons[0]`` when no parent has the child's ``id_key``, else ``reasons[1]`` (the id agrees
    but another key differs or is NULL). The first test is an anti join on the plain keys, so
    that a key many children share can be split; no pair of rows is ever built.
    """
    others = [k for k in keys if k != id_key]
    parent_keys = parent.select(*keys).where(F.col(id_key).isNotNull())
    for k in others:
        parent_keys = parent_keys.where(F.col(k).isNotNull())
    parent_ids = parent.select(id_key).where(F.col(id_key).isNotNull()).distinct()
    unmatched = child.join(parent_keys, list(keys), "left_anti")
    known = parent_ids.withColumn("_known", F.lit(True))
    return (unmatched.join(known, id_key, "left")
            .withColumn("reason", F.when(F.col("_known"), F.lit(reasons[1])).otherwise(F.lit(reasons[0])))
            .drop("_known"))


def childless_parents(parent: DataFrame, child: DataFrame, keys: Sequence[str], id_key: str) -> DataFrame:
    """Parents that get no child in the flattening, with ``n_other_type``: children carrying the
    parent's ``id_key`` under another (or a NULL) value of the other keys.

    Children are first reduced to one count per distinct key tuple, so the joins carry
    aggregates, not child rows.
    """
    counts = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    matched = counts.where(F.col(id_key).isNotNull())
    for k in keys:
        matched = matched.where(F.col(k).isNotNull())
    lonely = parent.join(matched.select(*keys), list(keys), "left_anti")
    per_id = counts.groupBy(id_key).agg(F.sum("_n").alias("_all"))
    lonely = lonely.join(per_id, id_key, "left")
    # The lonely parent has no child with its full key, so every child with its id differs.
    return lonely.withColumn("n_other_type", F.coalesce(F.col("_all"), F.lit(0)).cast("bigint")).drop("_all")
