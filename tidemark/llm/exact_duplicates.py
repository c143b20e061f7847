"""Exact duplicate removal with compressed fingerprint exchange.

Every task sorts short fingerprints of its texts, codes the gaps between them (Golomb-Rice) and
sends each owner its range. Owners answer with one bitmap per sender that marks fingerprints seen
more than once. Only the marked texts, the suspects, are then shuffled and compared byte for byte,
so the texts that occur once never leave their task.

Null texts count as empty. Nulls in other columns and extra columns do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.joins import settled, sized

# Fingerprint bits beyond log2(rows): about one text in a thousand is a suspect by chance.
SPARE_BITS = 10
# Fingerprints per owner, which decodes them all in memory (8 bytes each).
OWNER_FINGERPRINTS = 2_000_000


def encode_sorted(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code ascending distinct integers as gaps: quotients in unary, remainders in ``k`` bits."""
    gaps = np.diff(values, prepend=0).astype(np.int64)
    k = max(0, int(math.log2(max(1.0, float(gaps.mean())))))
    ends = np.cumsum((gaps >> k) + 1)
    unary = np.zeros(int(ends[-1]), dtype=np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(k, dtype=np.int64)) & 1
    return k, np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def decode_sorted(n: int, k: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` integers that ``encode_sorted`` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = np.diff(ends, prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(remainders, np.uint8))[:n * k].reshape(n, k).astype(np.int64)
    return np.cumsum((high << k) + (low << np.arange(k, dtype=np.int64)).sum(axis=1))


def _fingerprints(digests, bits: int) -> np.ndarray:
    """The leading ``bits`` of hexadecimal digests."""
    return np.array([int(d[:15], 16) for d in digests], dtype=np.int64) >> (60 - bits)


def _send(bits: int, owner_bits: int):
    """Per task: its distinct fingerprints, coded for each owner."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        senders, prints = None, []
        for batch in batches:
            if batch.num_rows:
                senders = batch.column("sender")[0].as_py()
                prints.append(_fingerprints(batch.column("digest").to_pylist(), bits))
        if senders is None:
            return
        values, times = np.unique(np.concatenate(prints), return_counts=True)
        owners = values >> (bits - owner_bits)
        cuts = np.flatnonzero(np.diff(owners, prepend=-1))
        rows = []
        for lo, hi in zip(cuts, [*cuts[1:], len(values)], strict=True):
            base = int(owners[lo]) << (bits - owner_bits)
            k, high, low = encode_sorted(values[lo:hi] - base)
            rows.append((senders, int(owners[lo]), int(hi - lo), k, high, low,
                         np.packbits(times[lo:hi] > 1).tobytes()))
        names = ("sender", "owner", "n", "k", "quotients", "remainders", "again")
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
    return send


def _answer(received: pd.DataFrame) -> pd.DataFrame:
    """Per owner: which fingerprints of each sender occur more than once overall."""
    lists = [decode_sorted(r.n, r.k, r.quotients, r.remainders) for r in received.itertuples()]
    values, senders = np.unique(np.concatenate(lists), return_counts=True)
    repeated = values[senders > 1]
    marks = [np.packbits(np.isin(v, repeated) | (np.unpackbits(np.frombuffer(a, np.uint8))[:len(v)] > 0)).tobytes()
             for v, a in zip(lists, received["again"], strict=True)]
    return pd.DataFrame({"sender": received["sender"], "owner": received["owner"], "marks": marks})


def _suspects(bits: int, owner_bits: int):
    """Per sender: the digests whose fingerprint an owner marked."""
    def pick(sent: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        prints = _fingerprints(sent["digest"], bits)
        values = np.unique(prints)
        counts = pd.Series(values >> (bits - owner_bits)).value_counts()
        marks = np.concatenate([np.unpackbits(np.frombuffer(a.marks, np.uint8))[:counts[a.owner]]
                                for a in answers.sort_values("owner").itertuples()])
        return pd.DataFrame({"digest": sent["digest"][np.isin(prints, values[marks > 0])].unique()})
    return pick


def with_digest(docs: DataFrame, text: str, name: str = "digest") -> DataFrame:
    """Add the SHA-256 of the UTF-8 text (null: of the empty text) as lower-case hexadecimal."""
    return docs.withColumn(name, F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def repeated_texts(docs: DataFrame, digests: DataFrame, id: str, text: str) -> tuple[DataFrame, int]:
    """One row per text that occurs more than once: ``digest``, ``keep_id`` (the largest id) and
    ``group_size``. ``digests`` holds one ``digest`` per row of ``docs`` and is already computed."""
    n = digests.count()
    spark = docs.sparkSession
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // OWNER_FINGERPRINTS)
    owner_bits = max(1, math.ceil(math.log2(owners)))
    bits = min(60, max(math.ceil(math.log2(max(2, n))) + SPARE_BITS, owner_bits + 1))

    sent = digests.select("sender", "digest").mapInArrow(
        _send(bits, owner_bits),
        "sender long, owner long, n long, k long, quotients binary, remainders binary, again binary")
    answers = sent.groupBy("owner").applyInPandas(_answer, "sender long, owner long, marks binary")
    suspects, rows = settled(
        digests.select("sender", "digest").groupBy("sender").cogroup(answers.groupBy("sender"))
        .applyInPandas(_suspects(bits, owner_bits), "digest string").distinct())

    texts = with_digest(docs.select(F.col(id).alias("keep_id"), F.coalesce(F.col(text), F.lit("")).alias("text")),
                        "text")
    return settled(
        texts.join(sized(suspects, rows), "digest", "left_semi")
        .groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1").select("digest", "keep_id", "group_size"))


def _digests(docs: DataFrame, id: str, text: str) -> DataFrame:
    return (with_digest(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text")
            .select("id", "digest", F.spark_partition_id().cast("long").alias("sender")).checkpoint())


def exact_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the largest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. A null id loses to any other."""
    digests = _digests(docs, id, text)
    groups, rows = repeated_texts(docs, digests, id, text)
    found = digests.join(sized(groups, rows), "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row left of each text: that with the largest id, and only one
    of rows that share both. All columns stay."""
    groups, rows = repeated_texts(docs, _digests(docs, id, text), id, text)
    key = "digest of text"
    marked = with_digest(docs, text, key)
    groups = sized(groups.withColumnsRenamed({"digest": key, "keep_id": "kept id of text"}), rows).drop("group_size")
    single = marked.join(groups, key, "left_anti")
    winners = marked.join(groups, key).filter(F.col(id).eqNullSafe(F.col("kept id of text"))).dropDuplicates([key])
    return single.select(docs.columns).unionByName(winners.select(docs.columns))


def exact_document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which row stays of each group of documents with the same text."""
    return exact_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
