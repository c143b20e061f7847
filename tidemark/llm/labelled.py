"""Bounded samples of labelled documents, on which small models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(id: str):
    """Whether a document is kept from training, to measure a model on: a third of all ids."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id: str, text: str) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents that are not held out, picked by
    a hash of their ids. Rows without a label do not count."""
    chosen = (labels.filter(F.col(label).isNotNull() & ~held_out(id)).select(F.col(id).alias("chosen id"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("chosen id"), "chosen id").limit(rows))
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("chosen id")).select("text", "label")
