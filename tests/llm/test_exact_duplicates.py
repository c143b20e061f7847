"""Exact duplicate removal against a plain grouping of the texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_duplicates as E

SCHEMA = "doc_id long, text string, digest string, keep_id string"


@pytest.fixture
def docs(spark):
    # Made-up rows: repeats, a repeated row, null and empty texts, and columns whose names clash.
    rows = [(i, f"text {i % 7}", "x", None) for i in range(40)]
    rows += [(50, None, None, "k"), (51, "", None, "k"), (52, "single", None, None), (53, "a" * 200_000, "", ""),
             (54, "twice", None, None), (54, "twice", None, None), (55, "Single", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_groups_equal_a_plain_grouping(docs):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in E.exact_duplicate_groups(docs).collect()}
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t")).collect()
    same = {t: [r.doc_id for r in rows if r.t == t] for t in {r.t for r in rows}}
    assert got == {(r.doc_id, max(same[r.t]), len(same[r.t]), r.doc_id == max(same[r.t])) for r in rows}


def test_one_row_of_each_text_stays_with_its_columns(docs):
    kept = E.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == 7 + 5
    assert {r.doc_id for r in rows} == {*range(33, 40), 51, 52, 53, 54, 55}


def test_empty_table(spark):
    assert E.exact_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert E.without_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("values", [[0], [5], [0, 1, 2, 3], [7, 900, 901, 2**40], list(range(0, 90_000, 17))])
def test_gap_code_round_trip(values):
    coded = E.encode_sorted(np.array(values, dtype=np.int64))
    assert E.decode_sorted(len(values), *coded).tolist() == values
