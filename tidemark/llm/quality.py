"""Text quality scores learned from preference pairs.

Every pair of a good and a bad labelled document is a preference. A Bradley-Terry model explains them
by the difference of the two documents' scores, which are weighted sums of simple measures of the
text. All labelled documents and all their pairs count: tasks sum the measures by steps of the score, and
the sums of two steps stand for all pairs between them. The threshold is the score quantile that matches
the share of bad documents among the labels.

Null and empty texts are scored like any other, as texts without characters. Where the labels hold
only one kind of document, every score is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.labelled import held_out
from tidemark.llm.words import FOLDED, HASHED_BYTES, slices, text_bytes, word_hashes

# Documents are summed by steps of 1/8 of the score, in which the probability of a pair is close to a line.
STEPS = 8
# Steps on either side of 0; scores beyond the last one share it.
FARTHEST = 64 * STEPS
# Labelled documents that a task sums at once.
SUMMED_ROWS = 2_000

BYTE_CLASSES = [bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" ", b"\n", b".,;:'\"?-()", b"!",
                bytes(b for b in range(33, 127) if chr(b) in "#$%&*+/<=>@[\\]^_`{|}~"), bytes(range(128, 256))]


def measures(column: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of bytes, and how long and how varied its words are."""
    raw, offsets = text_bytes(column)
    length = np.diff(offsets)
    shares = []
    for members in BYTE_CLASSES:
        table = np.zeros(256, dtype=np.int64)
        table[list(members)] = 1
        upto = np.append(0, np.cumsum(table[raw]))
        shares.append((upto[offsets[1:]] - upto[offsets[:-1]]) / np.maximum(length, 1))
    words, counts = word_hashes(column, FOLDED)
    ends = np.cumsum(counts)
    distinct = np.array([len(np.unique(words[e - n:e])) for e, n in zip(ends, counts, strict=True)])
    again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
    repeated = again[ends] - again[ends - counts]
    some = np.maximum(counts, 1)
    shares = np.stack(shares, axis=1)
    return np.column_stack([
        shares, np.log(shares + 0.003), np.log1p(counts), length / some / 10,
        np.log(np.maximum(distinct, 1)) / np.log(some + 1), distinct / some, np.log(repeated / some + 0.01)])


@dataclass(frozen=True)
class Ranking:
    """Weights of the standardised measures, and the score from which a document is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6)

    def strength(self, x: np.ndarray) -> np.ndarray:
        return self.standard(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.threshold - self.strength(x), -500, 500)))


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The measures of labelled documents, and which of them are good."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1), batch.column("good").to_numpy(zero_copy_only=False)


def _sums(model: Ranking):
    """Per kind of document and step of the score: the sums of 1 and the measures, times each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.triu_indices(len(model.weights) + 1)
        total = np.zeros((4 * FARTHEST, len(left)))
        for batch in batches:
            for at in range(0, batch.num_rows, SUMMED_ROWS):
                x, good = _columns(batch.slice(at, SUMMED_ROWS))
                z = np.column_stack([np.ones(len(x)), model.standard(x)])
                step = np.clip(np.floor(z[:, 1:] @ model.weights * STEPS), -FARTHEST, FARTHEST - 1).astype(np.int64)
                cell = step + np.where(good, 3 * FARTHEST, FARTHEST)
                order = np.argsort(cell, kind="stable")
                starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
                total[cell[order][starts]] += np.add.reduceat(z[order][:, left] * z[order][:, right], starts)
        some = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([total[c].tobytes() for c in some], pa.binary())], ["cell", "sums"])
    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per cell with the sums of all tasks."""
    total = {}
    for batch in batches:
        for cell, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[cell] = total.get(cell, 0) + np.frombuffer(sums)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int64()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["cell", "sums"])


def _newton_step(cells: np.ndarray, sums: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """How far Newton's method moves the weights, by all pairs of a good and a bad document."""
    size = len(weights) + 1
    products = np.zeros((len(cells), size, size))
    left, right = np.triu_indices(size)
    products[:, left, right] = products[:, right, left] = sums
    good = cells >= 2 * FARTHEST
    (n, z, zz), (m, y, yy) = ((p[:, 0, 0], p[:, 0, 1:], p[:, 1:, 1:]) for p in (products[good], products[~good]))
    pairs, high, low = n.sum() * m.sum(), z @ weights / n, y @ weights / m
    doubt = 1 / (1 + np.exp(np.clip(high[:, None] - low, -500, 500)))
    spread = doubt * (1 - doubt)
    # Within a step, the doubt changes with the score by its slope, the spread.
    gradient = (doubt @ m) @ z - (spread @ m) @ (zz @ weights - high[:, None] * z)
    gradient -= (n @ doubt) @ y + (n @ spread) @ (yy @ weights - low[:, None] * y)
    gradient = gradient / pairs - penalty * weights
    mixed = z.T @ spread @ y
    curvature = (np.tensordot(spread @ m, zz, 1) + np.tensordot(n @ spread, yy, 1) - mixed - mixed.T) / pairs
    return np.linalg.solve(curvature + penalty * np.eye(len(weights)), gradient)


def _quantile(values: DataFrame, n: int, share: float) -> float:
    """The value below which a share of the ``n`` rows of a one-column table lies, between its two neighbours."""
    place = (n - 1) * share
    first = int(place)
    near = values.orderBy(values.columns[0]).rdd.zipWithIndex().filter(lambda row: first <= row[1] <= first + 1).collect()
    return float(near[0][0][0] + (place - first) * (near[-1][0][0] - near[0][0][0]))


def fit_ranking(labelled: DataFrame, penalty: float = 1e-3) -> Ranking | None:
    """Fit the Bradley-Terry weights to all rows of ``labelled`` (measures ``x``, boolean ``good``) by Newton's
    method; None without both kinds of document. Every step reads the table again, so it should be cached."""
    each = [F.col("x")[i] for i in range(measures(pa.array([""])).shape[1])]
    n, n_good, *moments = labelled.agg(F.count("*"), F.count_if("good"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if n_good in (0, n):
        return None
    mean, scale = np.array(moments, dtype=float).reshape(2, -1)
    model = Ranking(mean, scale + 1e-6, np.zeros(len(mean)), 0.0)
    for _ in range(25):
        found = (labelled.mapInArrow(_sums(model), "cell long, sums binary").repartition("cell")
                 .mapInArrow(_added, "cell long, sums binary").toArrow())
        sums = np.stack([np.frombuffer(s) for s in found.column("sums").to_pylist()])
        step = _newton_step(found.column("cell").to_numpy(), sums, model.weights, penalty)
        model = replace(model, weights=model.weights + step)
        if np.abs(step).max() < 1e-3:
            break

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.strength(_columns(batch)[0]))], ["strength"])

    return replace(model, threshold=_quantile(labelled.mapInArrow(strengths, "strength double"), n, 1 - n_good / n))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", HASHED_BYTES):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(list(measures(part.column("text"))), pa.list_(pa.float64()))], ["id", "x"])


def labelled_measures(docs: DataFrame, labels: DataFrame, label: str, id: str, text: str) -> DataFrame:
    """The measures ``x`` of all labelled documents that are not held out, and whether they are ``good``.

    Texts are measured before the labels join them, so that no text is shuffled."""
    told = labels.filter(F.col(label).isNotNull()).select(F.col(id).alias("told id"), (F.col(label) == 1).alias("good"))
    schema = T.StructType().add("id", docs.schema[id].dataType).add("x", T.ArrayType(T.DoubleType()))
    return (docs.filter(~held_out(id)).select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(_measured, schema)
            .join(told, F.col("id") == F.col("told id")).select("x", "good"))


def _scorer(model: Ranking | None, text: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, HASHED_BYTES):
                scores = np.ones(part.num_rows) if model is None else model.score(measures(part.column(text)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, name])
    return run


def with_quality(docs: DataFrame, labels: DataFrame, name: str = "score", id: str = "doc_id", text: str = "text",
                 label: str = "quality") -> DataFrame:
    """``docs`` with a score from 0 to 1; documents from 0.5 on are good. ``labels`` has 1 for good ones.

    The score replaces a column of its name. Repeated rows get equal scores; an empty table stays empty."""
    docs = docs.drop(name)
    labelled = labelled_measures(docs, labels, label, id, text).persist()
    try:
        model = fit_ranking(labelled)
    finally:
        labelled.unpersist()
    schema = docs.withColumn(name, F.lit(0.0)).schema
    schema[name].nullable = True
    return docs.mapInArrow(_scorer(model, text, name), schema)


def good_documents(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score as good; all columns stay."""
    return with_quality(docs, labels, "quality score", id, text).filter(F.col("quality score") >= 0.5).select(docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was kept from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = with_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
