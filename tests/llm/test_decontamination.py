"""Benchmark decontamination against a search of every window in every text."""

import hashlib
import random
import re

import pytest

from tidemark.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for a in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[a:a + 10]), set()).add(str(item))
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if (k := tuple(w[a:a + n])) in windows:
                    hit |= set(range(a, a + n))
                    found |= windows[k]
        yield doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.fixture
def tables():
    # Made-up texts over a small vocabulary, so that partial matches are common.
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "B", "c1", "é", "d"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 8, 10, 14, 30]))) for i in range(12)] + [(90, None), (91, "?!"), (92, "A b C1 É")]
    docs = [(i, text(rng.randrange(60))) for i in range(60)] + [(100, None), (101, ""), (102, text(3000))]
    docs += [(110 + i, f"{text(20)}, {t}-{text(9)}") for i, t in items]
    return docs, items


def test_equals_a_search_of_every_window(spark, tables, monkeypatch):
    docs, items = tables
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(brute(docs, items))
    assert sorted(map(tuple, D.contamination(d, b).collect())) == want
    monkeypatch.setattr(D, "AUTOMATON_WORDS", 60)  # several passes
    assert sorted(map(tuple, D.contamination(d, b).collect())) == want


def test_spans_and_covered_documents_go(spark):
    leak = "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9 w10"
    clean = "nothing here, but text of its own: " * 3
    docs = spark.createDataFrame([(1, f"{clean}({leak.upper()}) end.", "x"), (2, clean, None), (3, leak, None), (4, None, None)],
                                 "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, leak)], "item_id long, text string")
    left = D.without_test_items(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"{clean}() end.", 2: clean, 4: None}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert D.contamination(none, items).count() == 0
    row = D.contamination(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), items).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
