"""Spelling variants against all edits of every word. The words are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tidemark.llm import spelling_variants as variants

LETTERS = "abé"


def by_edits(counts):
    """The rows of ``spelling_variants`` by trying every edit of every word."""
    letters = set("".join(counts))
    near, form = {}, {}
    for w in counts:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edited = ({a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters}
                  | {a + x + b[1:] for a, b in cuts if b for x in letters})
        near[w] = (edited - {w}) & set(counts)
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def made_up(seed, n):
    pick = random.Random(seed)
    words = {"".join(pick.choices(LETTERS, k=pick.choice([2, 3, 5, 6, 7, 8]))) for _ in range(n)}
    return {w: pick.choice([3, 4, 8, 20, 20, 100]) for w in words}


@pytest.mark.parametrize(("seed", "size"), [(1, 7), (2, 40), (3, 50_000)])
def test_equals_all_edits(spark, monkeypatch, seed, size):
    monkeypatch.setattr(variants, "RANGE_WORDS", size)
    monkeypatch.setattr(variants, "LOOKUP_WORDS", 30)
    counts = made_up(seed, 300) | {"x" * 3000: 5, "x" * 3001: 50, "lone": 3}
    found = variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == by_edits(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Hello HELLO_hello, wörld! ÀÉÎÕÜ", None, "", "hello wörld\nwörld", "naïve日本naïve naïve"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    expected = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    found = {r.word: r.n for r in variants.word_counts(docs).collect()}
    assert found == {w: n for w, n in expected.items() if n >= 3 and len(w) >= 5}


def test_empty_table(spark):
    assert variants.spelling_variants(variants.word_counts(spark.createDataFrame([], "text string"))).collect() == []


def test_counts_changed_texts_across_slices(spark, monkeypatch):
    monkeypatch.setattr(variants, "COUNTED_BYTES", 10)
    monkeypatch.setattr(variants, "HELD_WORDS", 2)
    docs = spark.createDataFrame([(i, f"stone river{'abc'[i % 3]}") for i in range(12)], "id long, text string")

    def turned(batch):
        return pa.array([f"{t} {t}" if i else None for i, t in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True)])

    found = {r.word: r.n for r in variants.word_counts(docs, change=turned, needs=["id"]).collect()}
    assert found == {"stone": 22, "rivera": 6, "riverb": 8, "riverc": 8}
