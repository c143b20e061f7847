"""Removal of benchmark passages from training texts with a generalised suffix automaton.

The automaton accepts every run of words of every test item. Training words stream through it; the
state after a word gives the longest run that ends there and also occurs in an item. Runs of
``WINDOW`` words or more count as leaks, and so does any occurrence of a whole item that is shorter.

Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z lower-cased. Null texts
have no words; items without words match nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import ALPHANUMERIC, HASHED_BYTES, cut_words, locate_words, slices, text_bytes, word_hashes

WINDOW = 10
# Words per automaton, which every Python worker holds (about 0.7 kB a word). A larger set of items
# is matched in several passes, one after another.
AUTOMATON_WORDS = 250_000

WORDS, HITS, ITEMS = "words in text", "words in test items", "matching test items"


class SuffixAutomaton:
    """Runs of words of several items, and which items hold a window or are one."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.window = window
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        order = sorted(range(len(self.length)), key=self.length.__getitem__)
        # The state whose runs include the last ``window`` words, or -1.
        self.window_state = [-1] * len(order)
        for v in order:
            if self.length[v] >= window:
                up = self.link[v]
                self.window_state[v] = v if self.length[up] < window else self.window_state[up]
        self.holders: dict[int, set[str]] = {}
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for item, words in items:
            v = 0
            for word in words:
                v = self.next[v][word]
                if self.window_state[v] >= 0:
                    self.holders.setdefault(self.window_state[v], set()).add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(v, []).append((len(words), item))
        # The nearest state up the suffix links, itself included, that ends a short item.
        self.ends_short = [0] * len(order)
        for v in order[1:]:
            self.ends_short[v] = v if v in self.whole else self.ends_short[self.link[v]]

    def _extend(self, last: int, word: int) -> int:
        if (q := self.next[last].get(word)) is not None:
            return q if self.length[q] == self.length[last] + 1 else self._clone(last, word, q)
        new = len(self.length)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._clone(p, word, q)
        return new

    def _clone(self, p: int, word: int, q: int) -> int:
        copy = len(self.length)
        self.next.append(dict(self.next[q]))
        self.length.append(self.length[p] + 1)
        self.link.append(self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def match(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """The spans of ``words`` inside occurrences of windows, and the items that hold them."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            while word not in self.next[state] and state:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            longest = 0
            if matched >= self.window:
                longest = self.window
                found.add(self.window_state[state])
            up = self.ends_short[state]
            while up:
                for n, item in self.whole[up]:
                    if n <= matched:
                        longest = max(longest, n)
                        items.add(item)
                up = self.ends_short[self.link[up]]
            if longest:
                spans.append((i - longest + 1, i + 1))
        return spans, items.union(*(self.holders[s] for s in found))


def _matcher(items: list[tuple[str, np.ndarray]], text: str, window: int):
    """Add to each row the words found in ``items`` (a bitmap) and those items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(w for _, w in items)]))
        automaton = SuffixAutomaton([(i, np.searchsorted(vocabulary, w).tolist()) for i, w in items], window)
        shortest = min((min(len(w), window) for _, w in items if len(w)), default=window)
        for batch in batches:
            for part in slices(batch, text, HASHED_BYTES):
                hashes, counts = word_hashes(part.column(text), ALPHANUMERIC)
                hit = np.zeros(len(hashes), dtype=bool)
                ids = np.searchsorted(vocabulary, hashes)
                known = vocabulary[np.minimum(ids, len(vocabulary) - 1)] == hashes if len(vocabulary) else hit
                ends = np.cumsum(counts)
                # Runs of known words within one text; only they can hold a window.
                cuts = np.unique(np.concatenate([[0], ends, np.flatnonzero(np.diff(known)) + 1]))
                per_row: dict[int, set[str]] = {}
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    if b - a >= shortest and known[a]:
                        spans, matching = automaton.match(ids[a:b].tolist())
                        for x, y in spans:
                            hit[a + x:a + y] = True
                        if matching:
                            per_row.setdefault(int(np.searchsorted(ends, a, side="right")), set()).update(matching)
                yield _with_matches(part, hit, counts, ends, per_row)
    return run


def _with_matches(part: pa.RecordBatch, hit, counts, ends, per_row) -> pa.RecordBatch:
    """Append this pass's matches to a row's columns, joined with those of earlier passes."""
    earlier = HITS in part.schema.names
    hits, items = [], []
    any_hit = np.add.reduceat(np.append(hit, False), np.minimum(ends - counts, len(hit))) * (counts > 0)
    for row, n in enumerate(counts):
        own = hit[ends[row] - n:ends[row]] if any_hit[row] else np.zeros(n, dtype=bool)
        names = per_row.get(row, set())
        if earlier:
            own = own | np.unpackbits(np.frombuffer(part.column(HITS)[row].as_py(), np.uint8))[:n].astype(bool)
            names = names | set(part.column(ITEMS)[row].as_py())
        hits.append(np.packbits(own).tobytes())
        items.append(sorted(names))
    kept = [(n, c) for n, c in zip(part.schema.names, part.columns, strict=True) if n not in (WORDS, HITS, ITEMS)]
    return pa.RecordBatch.from_arrays(
        [c for _, c in kept] + [pa.array(counts), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
        [n for n, _ in kept] + [WORDS, HITS, ITEMS])


def _followed(first: Callable, second: Callable) -> Callable:
    return lambda batches: second(first(batches))


def match_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                item_text: str = "text", window: int = WINDOW,
                then: tuple[Callable, T.StructType] | None = None) -> DataFrame:
    """``docs`` with three more columns: its number of words, a bitmap of those inside occurrences of
    windows, and the ids (as text) of the items that hold these windows.

    ``then`` is a function over the resulting batches, and the schema it returns. It runs in the same Python
    worker as the last pass, so that texts do not cross over to a second one."""
    items = items.select(F.col(item_id).cast("string").alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // (4 * AUTOMATON_WORDS) + 1
    schema = T.StructType([*docs.schema.fields, T.StructField(WORDS, T.LongType()),
                           T.StructField(HITS, T.BinaryType()), T.StructField(ITEMS, T.ArrayType(T.StringType()))])
    for i in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).toArrow()
        hashes, counts = word_hashes(part.column("text").combine_chunks(), ALPHANUMERIC)
        words = np.split(hashes, np.cumsum(counts)[:-1]) if len(counts) else []
        listed = [(item or "", w) for item, w in zip(part.column("item").to_pylist(), words, strict=True)]
        docs = docs.checkpoint() if i else docs  # so that one automaton at a time is in memory
        match = _matcher(listed, text, window)
        if then and i == passes - 1:
            docs = docs.mapInArrow(_followed(match, then[0]), then[1])
        else:
            docs = docs.mapInArrow(match, schema)
    return docs


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_hit = [int(np.unpackbits(np.frombuffer(h, np.uint8)).sum()) for h in batch.column(HITS).to_pylist()]
        items = batch.column(ITEMS).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(WORDS), pa.array(n_hit, pa.int64()), pa.array(map(len, items), pa.int64()),
             pa.array([hashlib.sha256(",".join(i).encode()).hexdigest() for i in items]),
             pa.array([n > 0 for n in n_hit])],
            [batch.schema.names[0], "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def contamination(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, those inside windows of test items, and a digest of those items' ids."""
    narrow = docs.select(F.col(id), F.col(text).alias("text"))
    schema = T.StructType([docs.schema[id], *T._parse_datatype_string(
        "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean").fields])
    return match_items(narrow, items, then=(_summary, schema))


def _cleaner(text: str, names: list[str], max_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = batch.column(text).to_pylist(), np.ones(batch.num_rows, dtype=bool)
            for row, hits in enumerate(batch.column(HITS).to_pylist()):
                if not any(hits):
                    continue
                own = batch.column(text).slice(row, 1)
                _, counts, begins, ends = locate_words(own, ALPHANUMERIC)
                hit = np.unpackbits(np.frombuffer(hits, np.uint8))[:counts[0]]
                kept[row] = hit.mean() <= max_coverage
                texts[row] = cut_words(text_bytes(own)[0], begins, ends, hit)
            columns = [pa.array(texts, batch.column(text).type) if n == text else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(kept))
    return run


def without_test_items(docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the spans that occur in test items, and without documents of which these spans
    are more than ``max_coverage`` of the words. Other rows and all columns stay as they are."""
    return match_items(docs, items, text, then=(_cleaner(text, docs.columns, max_coverage), docs.schema))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document also occurs in the benchmark's items."""
    return contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
