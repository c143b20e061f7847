"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut only when longer than a sequence. Pieces above a third of a sequence are matched
greedily, at most two to a sequence; shorter pieces then go where they leave the least room. How
pieces share sequences depends on their lengths alone, so the plan is made from one count per length
(at most as many as a sequence has tokens), and each piece finds its place by its rank among the
pieces of its length.

A null text is an empty one: it becomes the single end-of-text id. Repeated rows are packed again.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import slices

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Strings that the vocabulary adds to those of the rank file.
SPECIAL = {"<|endoftext|>": 50256}
# How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PIECE_TYPE = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType())]


def load_encoding(ranks_path: str):
    """The byte-level encoding of a rank file; ``SPECIAL`` strings in a text are single tokens."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first can be shorter than a sequence."""
    first = n_ids % capacity or min(n_ids, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, n_ids, capacity)]


def _pieces(ranks_path: str, capacity: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows, parts, ids_kept = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), END_OF_TEXT], dtype="<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    own = ids[start:start + length]
                    rows.append(row)
                    parts.append((piece, start, length, zlib.crc32(own.tobytes())))
                    if keep_ids:
                        ids_kept.append(own.astype(np.int32))
            table = np.array(parts, dtype=np.int64).reshape(-1, 4)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(table[:, 0].astype(np.int32)),
                       *(pa.array(table[:, i]) for i in (1, 2, 3))]
            names = [batch.schema.names[0], *(name for name, _ in PIECE_TYPE)]
            if keep_ids:
                columns.append(pa.array(ids_kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, from the number of pieces of each length.

    Returns (length, first rank, end rank, sequence of the first rank, offset): consecutive ranks of
    a length go to consecutive sequences, at the same offset.
    """
    left = dict(counts)
    placed = dict.fromkeys(counts, 0)
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by free room: (first sequence, number of sequences)
    slots: list[tuple[int, int, int, int, int]] = []
    used = 0

    def put(length: int, first: int, n: int, room: int) -> None:
        slots.append((length, placed[length], placed[length] + n, first, capacity - room))
        placed[length] += n
        left[length] -= n

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            open_runs.setdefault(room, []).append((first, n))

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= length and x + length <= capacity
                            and left[x] > (x == length)), None)
            n = left[length] if partner is None else min(left[length], left[partner])
            if partner == length:
                n = left[length] // 2
            put(length, used, n, capacity)
            if partner is not None:
                put(partner, used, n, capacity - length)
            leave(capacity - length - (partner or 0), used, n)
            used += n

    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            room = min((r for r in open_runs if r >= length), default=None)
            if room is None:
                room, each = capacity, capacity // length
                first, n = used, -(-left[length] // each)
                used += n
            else:
                each = room // length
                first, n = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room]
            filled = min(n, left[length] // each)
            for i in range(each if filled else 0):
                put(length, first, filled, room - i * length)
            leave(room - each * length, first, filled)
            rest = min(left[length], each) if filled < n else 0
            for i in range(rest):
                put(length, first + filled, 1, room - i * length)
            if rest:
                leave(room - rest * length, first + filled, 1)
                filled += 1
            leave(room, first + filled, n - filled)
    return slots


def pack(docs: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text",
         capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document: ``id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; with ``keep_ids`` also the token ids.

    ``ranks_path`` names the vocabulary's rank file, at the same path on every executor.
    """
    key = docs.schema[id]
    fields = [T.StructField("id", key.dataType), *(T.StructField(*f) for f in PIECE_TYPE)]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    pieces = (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
              .mapInArrow(_pieces(ranks_path, capacity, keep_ids), T.StructType(fields))
              .withColumn("task", F.spark_partition_id()).checkpoint())

    by_task = pieces.groupBy("task", "length").count()
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    slots = docs.sparkSession.createDataFrame(
        plan_sequences(counts, capacity), "slot_length long, rank_from long, rank_to long, first long, offset long")

    within = Window.partitionBy("task", "length").orderBy("id", "piece")
    rank = F.col("before") + F.row_number().over(within) - 1
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", rank)
    here = ((F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("rank_from"))
            & (F.col("rank") < F.col("rank_to")))
    return ranked.join(F.broadcast(slots), here).select(
        F.col("id").alias(id), "piece", "start", "length", "ids_crc32",
        (F.col("first") + F.col("rank") - F.col("rank_from")).alias("sequence_id"), "offset",
        *(["ids"] if keep_ids else []))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
