"""Passage removal against a search of every window in every document."""

import hashlib
import random
import re

import pytest

from tidemark.llm import repeated_passages as R

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute(docs):
    first = {}
    split = {doc: WORD.findall(text or "") for doc, text in docs}
    for doc, w in split.items():
        for a in range(len(w) - 12):
            key = tuple(w[a:a + 13])
            first[key] = min(first.get(key, doc), doc)
    for doc, w in split.items():
        gone = {a + i for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < doc for i in range(13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        yield doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.fixture
def docs():
    # Made-up texts: shared passages of 12 to 60 words, copies, loops, null, empty and long texts.
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["an", "Be", "cé", "do", "e"]) + str(rng.randrange(40)) for _ in range(n))
    shared = [text(n) for n in (12, 13, 14, 25, 60)]
    rows = [(i, f"{text(rng.randrange(30))}\n{rng.choice(shared)}\t {text(rng.randrange(40))}") for i in range(80)]
    rows += [(90, None), (91, ""), (92, rows[3][1]), (93, "loop " * 40), (94, "loop " * 90), (95, text(20_000)), (-4, shared[4])]
    return rows


def test_equals_a_search_of_every_window(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, R.repeated_words(frame).collect())) == sorted(brute(docs))


def test_texts_lose_only_the_passages(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    rows = [(1, f"one {passage}  end", None), (2, f"two,  {passage}\n last", "x"), (3, None, None), (None, passage, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string")
    left = R.without_repeated_passages(frame)
    assert left.columns == frame.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: rows[0][1], 2: "two,  \n last", 3: None, None: passage}


def test_empty_table(spark):
    assert R.repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0
