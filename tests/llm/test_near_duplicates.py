"""The near-duplicate join against a comparison of all pairs."""

import random

import pytest

from tidemark.llm import near_duplicates as N


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[a:a + 5]) for a in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def brute(docs):
    sets = {doc: shingles(text) for doc, text in docs}
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and label[a] < label[b] and 100 * len(x & y) >= 80 * len(x | y):
                    label[b], changed = label[a], True
    return {(doc, len(s), label[doc]) for doc, s in sets.items()}


@pytest.fixture
def docs():
    # Made-up texts: families with a few changed words each, some around the limit, one shared passage.
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(5000)}"
    passage, rows = [word() for _ in range(45)], []
    for family in range(12):
        base = [word() for _ in range(rng.choice([4, 6, 9, 30, 120]))] + passage * (family % 3 == 0)
        for _ in range(rng.choice([1, 2, 14])):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = word()
            rows.append((len(rows) * 7 % 1000, " ".join(own)))
    return rows + [(2001, None), (2002, ""), (2003, None), (2004, "One  two"), (2005, "one two"), (2006, "x " * 60_000)]


@pytest.mark.parametrize(("tile", "share"), [(4096, 1 / 1000), (3, 1 / 2)])
def test_equals_a_comparison_of_all_pairs(spark, docs, monkeypatch, tile, share):
    monkeypatch.setattr(N, "TILE_SETS", tile)
    monkeypatch.setattr(N, "HUB_SETS", tile)
    monkeypatch.setattr(N, "FREQUENT_SHARE", share)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in N.near_duplicate_components(frame).collect()} == brute(docs)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, None), (2, text + " more", "k"), (5, "other", None), (6, None, None), (7, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key string")
    left = N.without_near_duplicates(frame)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {2, 5, 6, 7}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert N.near_duplicate_components(none).count() == 0
    assert N.without_near_duplicates(none).count() == 0
