"""Hierarchies stored as one superior per member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def all_superiors(members: DataFrame, member: str, superior: str) -> DataFrame:
    """Everyone that each member reports to, over any number of levels: (``member``, ``superior``,
    ``level``), with level 1 for the direct superior.

    ``members`` has one row per member. Superiors who are no member, and NULL ones, lead nowhere.
    Each round doubles the levels covered: who stands 2^k levels above a member passes on their own
    superiors of up to 2^k levels. The result has a row per member and level, so it grows with the
    depth of the hierarchy, and the number of rounds with the logarithm of it.

    In a loop everyone reports to everyone, themselves included, at the fewest levels. Following a
    member further ends there: whoever comes next is known already.
    """
    known = members.select(F.col(member).alias(superior))
    lines = (members.select(member, superior).join(known, superior, "left_semi")
             .select(member, superior, F.lit(1).alias("level")).checkpoint())
    reach = 1
    while True:
        top = lines.filter(F.col("level") == reach)
        if top.isEmpty():
            return lines
        above = lines.select(F.col(member).alias(superior), F.col(superior).alias("_next"), F.col("level").alias("_more"))
        further = top.join(above, superior).select(member, F.col("_next").alias(superior), (F.col("_more") + reach).alias("level"))
        lines = lines.union(further).groupBy(member, superior).agg(F.min("level").alias("level")).checkpoint()
        reach *= 2
