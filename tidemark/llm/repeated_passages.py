"""Removal of passages that repeat across documents, by groups of equal windows.

A suffix starts at every word. Suffixes are split into groups by a prefix that stands for a whole run
of neighbouring windows: the least hash among the short word runs in a window, which equal windows
share. Groups of a single document hold no repeat and are dropped at once. The others are told apart
by the hash of a whole window, in sorted order: neighbours with equal hashes are repeats. No suffix tree
is built. Sorting spills to disk, so no group has to fit in memory.

A word goes when a window of ``WINDOW`` words that covers it also starts in a document with a smaller
id; the smallest id keeps its text. Null texts have no words. Ids are whole numbers and identify a
document: repeated rows are treated alike, and rows without an id are left as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.joins import settled, sized
from tidemark.llm.words import EXACT, cut_words, locate_words, slices, text_bytes, window_hashes, word_hashes

WINDOW = 13
# Long enough that unrelated texts rarely share one, so that most texts are never shuffled.
PREFIX_WORDS = 8
# Prefixes only choose what is compared, so 48 bits do: a chance match costs a little work and no result.
PREFIX_BITS = np.uint64(2**48 - 1)


def _windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the group prefix of each window, and the number of windows of each text."""
    words, counts = word_hashes(column, EXACT)
    whole, n_windows = window_hashes(words, counts, WINDOW)
    short, n_short = window_hashes(words, counts, PREFIX_WORDS)
    if not len(whole):
        return whole, whole, n_windows
    # The first short run of each window: texts have WINDOW - PREFIX_WORDS more of them than windows.
    first = np.arange(len(whole)) + np.repeat(np.cumsum(n_short) - n_short - np.cumsum(n_windows) + n_windows, n_windows)
    prefix = short[first]
    for step in range(1, WINDOW - PREFIX_WORDS + 1):
        prefix = np.minimum(prefix, short[first + step])
    return whole, prefix & PREFIX_BITS, n_windows


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct prefixes of each document."""
    for batch in batches:
        for part in slices(batch, "text"):
            _, prefix, counts = _windows(part.column("text"))
            ends = np.cumsum(counts)
            own = [np.unique(prefix[e - n:e]) for e, n in zip(ends, counts, strict=True)]
            ids = np.repeat(part.column("id").to_numpy(zero_copy_only=False), [len(o) for o in own])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(own).astype(np.int64)), pa.array(ids.astype(np.int64))], ["prefix", "id"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by prefix, those whose prefix another row has too."""
    held, held_shared = None, False  # the last row waits for its successor
    for batch in batches:
        if not batch.num_rows:
            continue
        prefix, ids = (batch.column(i).to_numpy() for i in (0, 1))
        if held is not None:
            prefix, ids = np.append(held[0], prefix), np.append(held[1], ids)
        same = prefix[1:] == prefix[:-1]
        shared = np.append(same, False) | np.append(held_shared, same)
        held, held_shared = (prefix[-1], ids[-1]), bool(shared[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c[:-1][shared[:-1]]) for c in (prefix, ids)], ["prefix", "id"])
    if held_shared:
        yield pa.RecordBatch.from_arrays([pa.array([held[0]]), pa.array([held[1]])], ["prefix", "id"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each document that fall in shared groups."""
    for batch in batches:
        for part in slices(batch, "text"):
            whole, prefix, counts = _windows(part.column("text"))
            ends, rows = np.cumsum(counts), part.column("prefixes")
            at = [np.flatnonzero(np.isin(prefix[e - n:e].astype(np.int64), rows[i].values.to_numpy()))
                  for i, (e, n) in enumerate(zip(ends, counts, strict=True))]
            picked = np.concatenate([a + e - n for a, e, n in zip(at, ends, counts, strict=True)])
            ids = np.repeat(part.column("id").to_numpy(), [len(a) for a in at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole[picked].astype(np.int64)), pa.array(ids), pa.array(np.concatenate(at).astype(np.int32))],
                ["window", "id", "at"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by window and id, those that do not have the window's smallest id."""
    window = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        windows, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        starts = np.flatnonzero(np.diff(windows, prepend=windows[0] ^ 1))
        least = ids[starts]
        if windows[0] == window:
            least[0] = first
        least = np.repeat(least, np.diff(np.append(starts, len(windows))))
        window, first = windows[-1], least[-1]
        yield batch.select(["id", "at"]).filter(pa.array(ids > least))


def _only(docs: DataFrame, found: DataFrame, id: str, found_id: str) -> DataFrame:
    """The rows of ``docs`` that have one in ``found``, picked before any text is shuffled."""
    ids = found.select(F.col(found_id).alias("found id"))
    return docs.join(sized(ids, ids.count()), F.col(id) == F.col("found id"), "left_semi")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document (``id``, ``text``) with repeats, ``id`` and the first words of the windows that also
    start in a document with a smaller id."""
    docs = docs.filter("id is not null")
    shared = (docs.mapInArrow(_prefixes, "prefix long, id long").repartition("prefix")
              .sortWithinPartitions("prefix").mapInArrow(_shared, "prefix long, id long")
              .groupBy("id").agg(F.collect_set("prefix").alias("prefixes")).checkpoint())
    return (_only(docs, shared, "id", "id").join(shared, "id").select("id", "text", "prefixes")
            .mapInArrow(_suffixes, "window long, id long, at int").repartition("window")
            .sortWithinPartitions("window", "id").mapInArrow(_later, "id long, at int")
            .groupBy("id").agg(F.collect_set("at").alias("windows")))


def _covered(windows: pa.Scalar, n_words: int) -> np.ndarray:
    """Which words the windows that start at ``windows`` cover."""
    starts = windows.values.to_numpy() if windows.is_valid else np.empty(0, np.int64)
    change = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + WINDOW, minlength=n_words + 1)
    return np.cumsum(change)[:n_words] > 0


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, windows in zip(batch.column("text"), batch.column("windows"), strict=True):
            words = (text.as_py() or "").encode().split()
            gone = _covered(windows, len(words))
            kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if windows.is_valid else words
            rows.append((len(words), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
        counts = [pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *counts, pa.array([r[2] for r in rows], pa.string())],
                                         ["id", "n_words", "n_removed", "kept_sha256"])


def _cleaner(text: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for row, windows in enumerate(batch.column(WINDOWS)):
                if windows.is_valid:
                    own = batch.column(text).slice(row, 1)
                    _, counts, begins, ends = locate_words(own, EXACT)
                    texts[row] = cut_words(text_bytes(own)[0], begins, ends, _covered(windows, counts[0]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch.column(n).type) if n == text else batch.column(n) for n in names], names)
    return run


WINDOWS = "windows of earlier documents"


def _apart(docs: DataFrame, id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """The documents with repeats, with these windows, and the others, whose texts need no shuffle."""
    found, n = settled(repeated_windows(docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")))
                       .withColumnsRenamed({"id": "id with repeats", "windows": WINDOWS}))
    same = F.col(id) == F.col("id with repeats")
    return _only(docs, found, id, "id with repeats").join(found, same), docs.join(sized(found.select("id with repeats"), n), same, "left_anti")


def repeated_words(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, its words, those removed, and a digest of the rest, joined by spaces."""
    repeats, others = _apart(docs.select(id, text), id, text)
    rows = (repeats.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(WINDOWS).alias("windows"))
            .unionByName(others.select(F.col(id).alias("id"), F.col(text).alias("text"),
                                       F.lit(None).cast("array<int>").alias("windows"))))
    kind = docs.schema[id].dataType.simpleString()
    return rows.mapInArrow(_summary, f"id {kind}, n_words long, n_removed long, kept_sha256 string") \
        .withColumnRenamed("id", id)


def without_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of the texts. Every row and column stays."""
    repeats, others = _apart(docs, id, text)
    return (repeats.select(*docs.columns, WINDOWS).mapInArrow(_cleaner(text, docs.columns), docs.schema)
            .unionByName(others))


def repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones."""
    return repeated_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))
