"""Preparation of a document corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one before kept. ``sf_dir``
holds the tables the stages refer to: quality labels and benchmark items.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import without_test_items
from tidemark.llm.exact_duplicates import without_exact_duplicates
from tidemark.llm.near_duplicates import without_near_duplicates
from tidemark.llm.packing import RANKS_FILE, pack
from tidemark.llm.quality import good_documents
from tidemark.session import work_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that consist mostly of them."""
    return without_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of every document in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_duplicates),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
