"""Ids by the table of distinct words against the tokenizer run on whole texts."""

import hashlib
import os
import random
import struct

import pytest

from tidemark.llm import word_tokens
from tidemark.llm.word_tokens import VOCABULARY_FILE, decode, encode, load_tokenizer
from tidemark.llm.words import slices

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
# Made-up texts with what splits or changes words in unusual ways.
ODD = ["", " ", None, "Hello world's  ABC", "a<|endoftext|>b <|startoftext|>", "ΑΣ ΟΔΟΣ. É É İ ™ 123 4a", "don't'S _foo_\x1cbar\x85x",
       " ́x y　z", "\x00 ﻿ \U0001f600\U0001f1e9\U0001f1ea", "日本語のテキスト", "x" * 5000, "!'s 'Re"]


def made_up(n):
    pick = random.Random(1)
    alphabet = [chr(c) for c in (*range(9, 127), *range(0xA0, 0x180), *range(0x300, 0x310), 0x2028, 0x1E9E, 0x212A)] + [" "] * 60
    return ["".join(pick.choices(alphabet, k=pick.randint(1, 200))) for _ in range(n)]


@pytest.mark.parametrize("block", [200, word_tokens.BLOCK_BYTES])
def test_equals_the_tokenizer(spark, monkeypatch, block):
    monkeypatch.setattr(word_tokens, "BLOCK_BYTES", block)
    monkeypatch.setattr(word_tokens, "slices", lambda batch, text: slices(batch, text, block))
    texts = ODD + made_up(300) + ODD
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids long").repartition(3)
    found = {r.doc_id: r for r in decode(encode(docs, PATH), PATH).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = load_tokenizer(PATH).encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids, repr(text)
        assert found[i].decoded == load_tokenizer(PATH).decode(ids, skip_special_tokens=False)


def test_empty_table_and_null_or_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert encode(spark.createDataFrame([], schema), PATH).collect() == []
    rows = [(None, "a"), (None, "a"), (1, None)]
    found = sorted(encode(spark.createDataFrame(rows, schema), PATH).collect(), key=str)
    assert [(r.doc_id, r.ids) for r in found] == [(1, []), (None, [320]), (None, [320])]


def test_ids_beyond_the_vocabulary_are_left_out(spark):
    tokens = spark.createDataFrame([([320, 999999, -1, 321],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in decode(tokens, PATH).collect()] == ["a</w> b</w>", None, ""]


def test_tasks_hold_one_block_each(spark):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(60)], "doc_id long, text string").repartition(6)
    assert encode(docs, PATH).rdd.getNumPartitions() == 6


def test_one_python_worker_places_decodes_and_hashes(spark, scratch):
    texts = [*ODD, "a b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = word_tokens.encoded_documents(spark, scratch)
    assert "EvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    tokenizer = load_tokenizer(PATH)
    for row in found.collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_small_packs_give_the_same_ids(spark, monkeypatch):
    monkeypatch.setattr(word_tokens, "GROUPS", 1)
    monkeypatch.setattr(word_tokens, "ENCODED_WORDS", 7)
    monkeypatch.setattr(word_tokens, "SENT_WORDS", 50)
    texts = made_up(40) + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r.ids for r in encode(docs, PATH).collect()}
    assert found == {i: load_tokenizer(PATH).encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
