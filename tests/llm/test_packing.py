"""Sequence packing: exact places for every token, and few sequences."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import pack_sequences
from tidemark.llm import packing as P

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), P.RANKS_FILE)


def sequences(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int]]]:
    placed: dict[int, list[tuple[int, int]]] = {}
    ranks = {length: [] for length in counts}
    for length, lo, hi, first, offset in P.plan_sequences(counts, capacity):
        ranks[length] += range(lo, hi)
        for i in range(hi - lo):
            placed.setdefault(first + i, []).append((offset, length))
    assert all(sorted(r) == list(range(counts[length])) for length, r in ranks.items())
    return placed


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 50), min_size=1))
def test_every_rank_has_one_place_without_gaps(counts):
    for pieces in sequences(counts, 30).values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 30


def test_large_pieces_pair_and_small_ones_fill():
    assert len(sequences({60: 10, 40: 10}, 100)) == 10
    assert len(sequences({70: 5, 30: 3, 15: 4}, 100)) == 5
    assert len(sequences({100: 3, 1: 100}, 100)) == 4


def test_only_the_first_piece_is_short():
    assert P.cut(2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)]
    assert P.cut(1024, 1024) == [(0, 1024)]
    assert P.cut(1, 1024) == [(0, 1)]


@pytest.fixture
def docs(spark):
    # Made-up rows, with null, empty and long texts and a repeated row.
    rows = [(i, "one two three " * (i + 1), None) for i in range(30)]
    rows += [(40, None, "x"), (41, "", "x"), (42, "don't  stop\n\n 12 é" * 900, None), (1, "one two three ", None)]
    rows += [(43, "a<|endoftext|>b <|endoftext|", None), (44, "<|endoftext|>" * 3, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(4)


def test_ids_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    packed = P.pack(docs, RANKS, capacity=64, keep_ids=True).collect()
    got = sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed)
    want = []
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, P.END_OF_TEXT], "<u4")
        want += [(row.doc_id, i, s, n, zlib.crc32(ids[s:s + n].tobytes())) for i, (s, n) in enumerate(P.cut(len(ids), 64))]
    assert got == sorted(want)
    assert all(len(r.ids) == r.length for r in packed)
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_the_corpus_ends_in_token_ids(spark, docs):
    encoding = P.load_encoding(RANKS)
    ids: dict[int, list[int]] = {}
    for r in sorted(pack_sequences(spark, docs.filter("doc_id != 1"), "").collect(), key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert all(own.pop() == P.END_OF_TEXT for own in ids.values())
    assert {i: encoding.decode(own) for i, own in ids.items()} == {
        r.doc_id: r.text or "" for r in docs.filter("doc_id != 1").collect()}


def test_empty_table(spark):
    assert P.pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
