"""Groups of spelling variants: words one edit apart, each led to its most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into the other. Such words share
the first half of the one or the rest of it, so a search among the words that begin alike, and another among
the reversed words that do, finds every pair.

A search walks a sorted list of words. Adjacent words share a prefix, and with it the rows of the edit matrix
that the prefix filled, so each row is worked out once per distinct prefix. A row needs three columns: others
cost two edits at least. Once all three do, no word with that prefix is near, and the whole range is skipped.
Rows of many words looked up at once, one for each prefix still alive, are NumPy columns.

The sorted list is dealt to tasks by ranges of words, each small enough for memory; a word looked up goes to
the ranges that hold words with the first half of it.

Null texts have no words. Repeated rows count again. An empty table has no words. Extra columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import settled, sized
from tidemark.llm.words import slices

WORD = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Text whose words are counted at once.
COUNTED_BYTES = 1024 * 1024
# Distinct words that a task holds before it hands on their counts.
HELD_WORDS = 150_000
MIN_LENGTH = 5
MIN_TIMES = 3
# A form occurs at least so many times as often as the word that it replaces.
FORM_TIMES = 2
# Words of a sorted list that a task holds, and words looked up in it at once.
RANGE_WORDS = 50_000
LOOKUP_WORDS = 10_000
FAR = 9


def _counts(min_length: int, change: Callable[[pa.RecordBatch], pa.Array] | None):
    def counted(found: Counter) -> pa.RecordBatch:
        words = [w for w in found if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                texts = change(part) if change else part.column("text")
                text = "\n".join(t for t in texts.to_pylist() if t)
                found.update(WORD.findall(text.encode().translate(LOWER).decode()))
                if len(found) >= HELD_WORDS:
                    yield counted(found)
                    found = Counter()
        yield counted(found)
    return run


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_times: int = MIN_TIMES,
                change: Callable[[pa.RecordBatch], pa.Array] | None = None, needs: Sequence[str] = ()) -> DataFrame:
    """How often (``n``) each ``word`` of enough letters occurs; A-Z are lower-cased.

    ``change`` may give other texts to count, from batches with the column ``text`` and those that it ``needs``.
    It runs in the Python worker that counts, so that a task holds its texts only once."""
    return (docs.select(F.col(text).alias("text"), *needs).mapInArrow(_counts(min_length, change), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_times))


class Letters:
    """The characters of several words; zero behind a word's end."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.codes = np.append(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.uint32(0))

    def at(self, word: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        inside = (place < self.length[word]) & (np.asarray(place) >= 0)
        return self.codes[np.where(inside, self.start[word] + place, len(self.codes) - 1)]


def shared_prefixes(letters: Letters) -> np.ndarray:
    """How many characters each of the sorted words shares with the one before; -1 for the first."""
    shared = np.zeros(len(letters.length), np.int64)
    shared[:1] = -1
    alike = np.arange(1, len(shared))
    while len(alike):
        own = letters.at(alike, shared[alike])
        alike = alike[(own != 0) & (own == letters.at(alike - 1, shared[alike]))]
        shared[alike] += 1
    return shared


def near_in_list(listed: Letters, shared: np.ndarray, asked: Letters, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``asked``, place in ``listed``) of words that differ by one edit and share the first
    ``exact`` characters of the word asked for. The words of ``listed`` are distinct and sorted."""
    ask = np.arange(len(asked.length))
    low, high = np.zeros_like(ask), np.full_like(ask, len(listed.length))
    row = np.stack([np.full_like(ask, FAR), np.zeros_like(ask), np.ones_like(ask)])
    found, depth = [], 0
    while len(ask):
        heads = np.flatnonzero(shared <= depth)
        first, last = np.searchsorted(heads, low), np.searchsorted(heads, high)
        n = last - first
        parent = np.repeat(np.arange(len(ask)), n)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(n) - n - first, n)
        low, high, ask, row = heads[child], np.append(heads[1:], len(shared))[child], ask[parent], row[:, parent]

        ended = listed.length[low] == depth
        beyond = asked.length[ask] - depth
        hit = ended & (np.abs(beyond) <= 1) & (exact[ask] <= depth)
        hit[hit] = row[beyond[hit] + 1, np.flatnonzero(hit)] == 1
        found.append((ask[hit], low[hit]))

        letter = listed.at(low, depth)
        a, b, c = row
        same = letter == asked.at(ask, depth)
        left = np.minimum(b + 1, a + (letter != asked.at(ask, depth - 1)))
        middle = np.minimum(np.minimum(c, left) + 1, b + ~same)
        right = np.minimum(middle + 1, c + (letter != asked.at(ask, depth + 1)))
        row = np.stack([left, middle, right])
        depth += 1
        fixed = depth <= exact[ask]
        row[:, fixed] = np.array([[1], [0], [1]])
        for i in range(3):
            row[i, asked.length[ask] < depth - 1 + i] = FAR
        alive = ~ended & np.where(fixed, same, row.min(axis=0) <= 1)
        low, high, ask, row = low[alive], high[alive], ask[alive], row[:, alive]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def halves(word: str, backward: bool) -> int:
    """How many first characters near words must share with ``word``, or last ones of the word reversed."""
    return len(word) - len(word) // 2 if backward else len(word) // 2


def _asked(bounds: list[str], backward: bool):
    """Each word for the range that it is in, and for those in which words may be near it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            rows, ranges, asks = [], [], []
            for row, word in enumerate(words):
                begin = word[:halves(word, backward)]
                near = range(max(0, bisect_right(bounds, begin) - 1), max(1, bisect_right(bounds, begin + "\U0010ffff")))
                ranges += [max(0, bisect_right(bounds, word) - 1), *near]
                asks += [False, *[True] * len(near)]
                rows += [row] * (len(near) + 1)
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges, pa.int32()), pa.array(asks, pa.bool_()), batch.column(0).take(taken), batch.column(1).take(taken)],
                ["range", "asks", "word", "n"])
    return run


def _near(backward: bool):
    """Per word asked for in a range: how many words there are near, and the most frequent of them."""
    turned = (lambda w: w[::-1]) if backward else (lambda w: w)

    def answer(words: list[str], times: np.ndarray, listed: Letters, shared: np.ndarray, rank: np.ndarray, own: list[str]) -> pa.RecordBatch:
        asked = Letters(own)
        ask, near = near_in_list(listed, shared, asked, np.array([halves(w, backward) for w in own], np.int64))
        if backward:  # words that share the first half too were found among those that begin alike
            begins = [w[len(w) - len(w) // 2:] for w in own]
            fresh = np.array([not words[v].endswith(begins[q]) for q, v in zip(ask.tolist(), near.tolist(), strict=True)], bool)
            ask, near = ask[fresh], near[fresh]
        order = np.lexsort((rank[near], -times[near], ask))
        ask, near = ask[order], near[order]
        starts = np.flatnonzero(np.diff(ask, prepend=-1))
        best = near[starts]
        return pa.RecordBatch.from_arrays(
            [pa.array([turned(own[q]) for q in ask[starts].tolist()], pa.string()), pa.array(np.diff(np.append(starts, len(ask)))),
             pa.array(times[best]), pa.array([turned(words[v]) for v in best.tolist()], pa.string())],
            ["word", "n_near", "form_n", "form"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, words, times, index = None, [], [], None
        for batch in batches:
            ranges, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(ranges) != 0) | np.diff(asks)) + 1
            for first, last in zip([0, *edges], [*edges, len(ranges)], strict=True):
                if first == last:
                    continue
                if ranges[first] != here:
                    here, words, times, index = ranges[first], [], [], None
                own = batch.column(2).slice(first, last - first).to_pylist()
                if not asks[first]:
                    words += own
                    times.append(batch.column(3).slice(first, last - first).to_numpy())
                elif words:
                    if index is None:
                        listed = Letters(words)
                        rank = np.empty(len(words), np.int64)
                        rank[sorted(range(len(words)), key=lambda i: turned(words[i]))] = np.arange(len(words))
                        index = words, np.concatenate(times), listed, shared_prefixes(listed), rank
                    for at in range(0, len(own), LOOKUP_WORDS):
                        yield answer(*index, own[at:at + LOOKUP_WORDS])
    return run


def _found(counts: DataFrame, n_words: int, backward: bool) -> DataFrame:
    """What the search among the words that begin alike, or end alike, finds for each word."""
    words = counts.select((F.reverse("word") if backward else F.col("word")).alias("word"), "n")
    n_ranges = max(1, n_words // RANGE_WORDS)
    bounds = words.repartitionByRange(n_ranges, "word").groupBy(F.spark_partition_id()).agg(F.min("word").alias("first"))
    bounds = sorted(r.first for r in bounds.select("first").collect())
    return (words.mapInArrow(_asked(bounds, backward), "range int, asks boolean, word string, n long")
            .repartition("range").sortWithinPartitions("range", "asks", "word")
            .mapInArrow(_near(backward), "word string, n_near long, form_n long, form string"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to. Each form is more frequent than the one before, so
    following the forms' own forms at once takes few rounds."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots, n = settled(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(sized(further, n), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame) -> DataFrame:
    """One row per word of ``counts`` (``word``, distinct, and ``n``): how many words are near it
    (``n_near``); its ``form``, the most frequent of them if at least twice as frequent, and ``form_n``; and
    the ``root`` that the forms lead to. Of equally frequent words the first in character order counts."""
    counts, n_words = settled(counts.select("word", "n"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form")))
    near = (_found(counts, n_words, False).union(_found(counts, n_words, True))
            .groupBy(F.col("word").alias("of")).agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    is_form = -F.col("best.less") >= FORM_TIMES * F.col("n")
    told = counts.join(near, F.col("word") == F.col("of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots, n = settled(_roots(told.filter("form is not null")).withColumnRenamed("word", "of"))
    return told.join(sized(roots, n), F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
