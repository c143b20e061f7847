"""Toxicity severity by cumulative-link ordinal regression.

One weighted sum of the words and word beginnings in a text is compared with ordered thresholds, one between each two
grades, so that all grades share the same weights. The result is the expected grade.

Labels often say only whether a text is toxic. ``graded`` then tells mild from severe ones by how many
of their words are typical of toxic texts. Null and empty texts have no words and get the grade that
this implies. Without toxic examples every severity is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import labelled_sample
from tidemark.llm.words import ALPHANUMERIC, locate_words, mix, slices, text_bytes

# The model is fitted on the driver on this many documents at most, and uses this many words.
TRAINING_DOCUMENTS = 6_000
WORDS = 256
# Bytes of the word beginnings that count as words of their own: they catch inflected forms.
BEGINNINGS = range(4, 9)
# Words in fewer training documents tell nothing.
LEAST_DOCUMENTS = 4


@dataclass(frozen=True)
class Severity:
    """The known words (hashes, ascending), their weights and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, x: np.ndarray) -> np.ndarray:
        return above(x @ self.weights, self.thresholds).sum(axis=1)


def above(strength: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The probability that each text exceeds each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - strength[:, None], -500, 500)))


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and their beginnings, and the text that each is in."""
    words, counts, begins, ends = locate_words(column, ALPHANUMERIC)
    rows = np.repeat(np.arange(len(column)), counts)
    raw = text_bytes(column)[0]
    hashes, owners, beginning = [words], [rows], np.zeros(len(words), dtype=np.uint64)
    for length in range(1, BEGINNINGS.stop):
        longer = ends - begins >= length
        rows, begins, ends, beginning = rows[longer], begins[longer], ends[longer], beginning[longer]
        beginning = beginning * np.uint64(0x100000001B3) + ALPHANUMERIC.code[raw[begins + length - 1]]
        if length in BEGINNINGS:
            hashes.append(mix(beginning + np.uint64(length)))
            owners.append(rows)
    return np.concatenate(hashes), np.concatenate(owners)


def word_counts(words: np.ndarray, rows: np.ndarray, n_texts: int, known: np.ndarray) -> np.ndarray:
    """log(1 + times) of each known word in each text."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    hit = known[at] == words
    cells = np.bincount(rows[hit] * len(known) + at[hit], minlength=n_texts * len(known))
    return np.log1p(cells.reshape(n_texts, len(known)))


def telling_words(words: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The words whose presence differs most between toxic and other texts."""
    order = np.lexsort((row, words))
    words, row = words[order], row[order]
    new = np.append(True, (words[1:] != words[:-1]) | (row[1:] != row[:-1]))[:len(words)]
    words, row = words[new], row[new]
    vocabulary, at = np.unique(words, return_inverse=True)
    inside, total = np.bincount(at, toxic[row]), np.bincount(at)
    share = toxic.mean()
    strength = (inside - share * total) ** 2 / (total * share * (1 - share))
    strength[total < LEAST_DOCUMENTS] = 0
    best = np.argsort(-strength, kind="stable")[:WORDS]
    return np.sort(vocabulary[best[strength[best] > 0]])


def graded(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes/no labels: 0 for clean texts, 2 for toxic ones with more typical words than
    the median toxic text, else 1."""
    typical = x[toxic].mean(axis=0) > x[~toxic].mean(axis=0)
    amount = x[:, typical].sum(axis=1)
    return np.where(toxic, 1 + (amount > np.median(amount[toxic])), 0)


def fit_severity(x: np.ndarray, grade: np.ndarray, penalty: float = 1e-3, rounds: int = 400):
    """Weights and thresholds that maximise the likelihood of the grades, by gradient ascent (Adam)."""
    n_thresholds = int(grade.max())
    exceeded = grade[:, None] > np.arange(n_thresholds)
    share = np.clip(exceeded.mean(axis=0), 1e-6, 1 - 1e-6)
    first = -np.log(share / (1 - share))
    # The first threshold and the logarithms of the steps to the next ones keep them in order.
    value = np.concatenate([np.zeros(x.shape[1]), first[:1], np.log(np.maximum(np.diff(first), 0.05))])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    rows = np.arange(len(grade))
    for t in range(1, rounds + 1):
        weights, steps = value[:x.shape[1]], np.exp(value[x.shape[1] + 1:])
        thresholds = value[x.shape[1]] + np.append(0, np.cumsum(steps))
        p = np.column_stack([np.ones(len(x)), above(x @ weights, thresholds), np.zeros(len(x))])
        own = np.maximum(p[rows, grade] - p[rows, grade + 1], 1e-12)
        slope = p * (1 - p)
        by_strength = (slope[rows, grade] - slope[rows, grade + 1]) / own
        by_threshold = np.array([(slope[grade == k, k] / own[grade == k]).sum() - (slope[grade == k - 1, k] / own[grade == k - 1]).sum()
                                 for k in range(1, n_thresholds + 1)]) * -1
        by_step = [by_threshold[k:].sum() * steps[k - 1] for k in range(1, n_thresholds)]
        gradient = np.concatenate([x.T @ by_strength, [by_threshold.sum()], by_step]) / len(x)
        gradient[:x.shape[1]] -= penalty * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        value = value + 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    steps = np.exp(value[x.shape[1] + 1:])
    return value[:x.shape[1]], value[x.shape[1]] + np.append(0, np.cumsum(steps))


def fit(texts: pa.Array, label: np.ndarray) -> Severity | None:
    """Fit on texts with grades (0, 1, ...) or yes/no labels; None without toxic or clean examples."""
    toxic = label > 0
    if toxic.all() or not toxic.any():
        return None
    words, rows = text_words(texts)
    known = telling_words(words, rows, toxic)
    if not len(known):
        return None
    x = word_counts(words, rows, len(texts), known)
    return Severity(known, *fit_severity(x, label if label.max() > 1 else graded(x, toxic)))


def _scorer(model: Severity | None, text: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                severity = np.zeros(part.num_rows)
                if model is not None:
                    severity = model.expected(word_counts(*text_words(part.column(text)), part.num_rows, model.words))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(severity)], [*part.schema.names, name])
    return run


def with_severity(docs: DataFrame, labels: DataFrame, name: str = "severity", id: str = "doc_id", text: str = "text",
                  label: str = "toxic") -> DataFrame:
    """``docs`` with the expected toxicity grade of each text, from 0 up.

    The grade replaces a column of its name. Repeated rows get equal grades; an empty table stays empty."""
    docs = docs.drop(name)
    sample = labelled_sample(docs, labels, label, TRAINING_DOCUMENTS, id, text).toArrow()
    model = None
    if sample.num_rows:
        model = fit(sample.column("text").combine_chunks(), sample.column("label").to_numpy().astype(np.int64))
    schema = docs.withColumn(name, F.lit(0.0)).schema
    schema[name].nullable = True
    return docs.mapInArrow(_scorer(model, text, name), schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected toxicity grade (0 clean, 1 mild, 2 severe) of every document; toxic from 0.5 on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = with_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.withColumn("toxic", F.col("severity") >= 0.5)
