"""Token ids of documents by way of a table of distinct words, and the way back.

A byte-pair vocabulary that drops white space encodes the words between white space one by one, so each
distinct word needs encoding only once, however often it occurs:

1. Tasks split their texts. A block of documents becomes the list of its words, the most frequent first and
   equally frequent ones sorted, and per document the places of its words in that list.
2. The words of all blocks come together by checksum, as one table of distinct words with the places of each.
   Each is encoded once, and its ids go back to all its places. Words travel in compressed packs, one per block
   and group of checksums, as a row for each word would take three times the room.
3. Each block's list of token ids meets its documents again, and the ids take their words' positions. What
   is made from a document's ids, such as its decoded text, can be made there too: another step in Python
   would be another worker beside this one, with its own memory.

There are as many groups as blocks or more, so a group has no more words than a block, and a word that is in every document has one row per
block. Decoding looks up the piece of every id in the vocabulary, whose size its file fixes.

A null text is an empty one and has no ids. Repeated rows are encoded again; an empty table stays empty.
Extra columns are ignored. The vocabulary's file must be at the same path on every executor.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.words import slices
from tidemark.session import default_parallelism, work_folder

VOCABULARY_FILE = "word_bpe_49k.json"
# Text whose words share a list. A larger block has fewer words for its size, but a task holds it in memory.
BLOCK_BYTES = 32 * 1024 * 1024
# Groups of checksums that words are dealt to, at least.
GROUPS = 256
# Words encoded at a time.
ENCODED_WORDS = 10_000
# Encoded words that a task sorts by block before it hands them on.
SENT_WORDS = 200_000


@lru_cache(1)
def load_tokenizer(path: str):
    """The tokenizer of a vocabulary file, without truncation and padding."""
    # Spark runs a task per core; threads of their own would only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _compressed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expanded(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def pack(numbers: np.ndarray) -> bytes:
    """Small integers compressed, their low bytes first."""
    return _compressed(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpack(data: bytes) -> np.ndarray:
    """The integers that ``pack`` packed."""
    planes = np.frombuffer(_expanded(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, len(planes) // 4).T).view("<i4").ravel()


def _one(value, kind: pa.DataType) -> pa.Array:
    """A column of one value; an array is a list's items."""
    if isinstance(value, (pa.Array, np.ndarray)):
        return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), pa.array(value).cast(kind.value_type))
    return pa.array([value], kind)


def _split(schema: pa.Schema):
    """Per block its list of words; per run of documents in it their words' places in the list."""
    def block_rows(key: int, pages: list[tuple]) -> Iterator[pa.RecordBatch]:
        words = pa.concat_arrays([coded.dictionary for _, _, coded in pages]).dictionary_encode()
        place = words.indices.to_numpy()
        starts = np.cumsum([0, *(len(coded.dictionary) for _, _, coded in pages)])
        pages = [(ids, n, place[start:][coded.indices.to_numpy()]) for start, (ids, n, coded) in zip(starts, pages, strict=False)]
        order = pc.sort_indices(words.dictionary).to_numpy()
        order = order[np.argsort(-sum(np.bincount(p, minlength=len(order)) for _, _, p in pages)[order], kind="stable")]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        rows = [(key, ids, pack(n), pack(rank[p]), None) for ids, n, p in pages]
        rows.append((key, None, None, None, words.dictionary.take(pa.array(order))))
        for row in rows:
            yield pa.RecordBatch.from_arrays([_one(v, f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, pages, size = None, [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                if size >= BLOCK_BYTES:
                    yield from block_rows(key, pages)
                    key, pages, size = key + 1, [], 0
                if key is None:
                    key = part.column("task")[0].as_py() << 33
                text = pc.fill_null(part.column("text"), "").cast(pa.large_string())
                # A stop or comma is never part of the word before it.
                words = pc.ascii_split_whitespace(pc.replace_substring_regex(text, "([A-Za-z])([.,])", r"\1 \2"))
                pages.append((part.column("id"), pc.list_value_length(words).to_numpy(), words.flatten().dictionary_encode()))
                size += pc.sum(pc.binary_length(text)).as_py()
        if pages:
            yield from block_rows(key, pages)
    return run


def _dealt(groups: int):
    """Each block's words in packs by checksum, with their places as steps from one to the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = batch.column("words")[row].values
                group = np.fromiter(map(crc32, words.cast(pa.binary()).to_pylist()), np.int64, len(words)) % groups
                order = np.argsort(group, kind="stable")
                cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
                # No word holds white space.
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*cuts, len(order)], pa.int32()), words.take(pa.array(order))), " ")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[order][cuts]), pa.repeat(batch.column("block")[row], len(cuts)),
                     pa.array([pack(np.diff(p, prepend=0)) for p in np.split(order, cuts[1:])], pa.binary()),
                     pa.array([_compressed(t.encode()) for t in texts.to_pylist()], pa.binary())], ["group", "block", "places", "words"])
    return run


def _encode(path: str):
    """The token ids of each word, from packs sorted by group. A row tells a block the places of several words, as
    steps from one to the next, then their numbers of ids (``shape``), and the ids (``data``)."""
    def sent(found: list[tuple]) -> pa.RecordBatch:
        blocks, places, lengths = (np.concatenate([f[i] for f in found]) for i in range(3))
        ids = [i for f in found for i in f[3]]
        order = np.lexsort((places, blocks))
        cuts = np.flatnonzero(np.diff(blocks[order], prepend=-1))
        parts = np.split(order, cuts[1:])
        shapes = [pack(np.append(np.diff(places[p], prepend=0), lengths[p])) for p in parts]
        data = [pack(np.frombuffer(b"".join([ids[i] for i in p]), "<i4")) for p in parts]
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks[order][cuts]), pa.array(shapes, pa.binary()), pa.array(data, pa.binary())], ["block", "shape", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, found = load_tokenizer(path), []
        rows = ([column[row].as_py() for column in batch.columns] for batch in batches for row in range(batch.num_rows))
        for _, packs in groupby(rows, key=lambda row: row[0]):
            blocks, places, words = [], [], []
            for _, block, steps, text in packs:
                places.append(np.cumsum(unpack(steps)))
                blocks.append(np.full(len(places[-1]), block))
                words.append(pa.array(_expanded(text).decode().split(" "), pa.string()))
            words = pa.concat_arrays(words).dictionary_encode()
            ids = []
            for first in range(0, len(words.dictionary), ENCODED_WORDS):
                part = words.dictionary.slice(first, ENCODED_WORDS).to_pylist()
                ids += [np.array(e.ids, "<i4").tobytes() for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            own = [ids[i] for i in words.indices.to_pylist()]
            found.append((np.concatenate(blocks), np.concatenate(places), np.array([len(i) // 4 for i in own]), own))
            if sum(len(f[3]) for f in found) >= SENT_WORDS:
                yield sent(found)
                found = []
        if found:
            yield sent(found)
    return run


def _positioned(schema: pa.Schema, then: list[Callable[[pa.ListArray], pa.Array]]):
    """Documents with their ids and what ``then`` makes of these, from rows sorted so that each block's words
    precede its documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, shapes, parts, values = None, [], [], None
        for batch in batches:
            for row in range(batch.num_rows):
                key, is_text, shape, data = (batch.column(i)[row].as_py() for i in range(4))
                if key != block:
                    block, shapes, parts, values = key, [], [], None
                shape, data = unpack(shape), unpack(data)
                if not is_text:
                    shapes.append(shape.reshape(2, -1))
                    parts.append(data)
                    continue
                if values is None:
                    places = np.concatenate([np.cumsum(steps) for steps, _ in shapes])
                    sizes = np.concatenate([n for _, n in shapes])
                    lengths, starts = np.empty((2, len(places)), np.int64)
                    lengths[places], starts[places] = sizes, np.cumsum(sizes) - sizes
                    values, shapes, parts = np.concatenate(parts), [], []
                n = lengths[data]
                ends = np.append(0, np.cumsum(n))
                ids = values[np.repeat(starts[data] - ends[:-1], n) + np.arange(ends[-1])]
                cuts = ends[np.append(0, np.cumsum(shape))]
                ids = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))
                found = [batch.column("ids")[row].values, ids, *(make(ids) for make in then)]
                yield pa.RecordBatch.from_arrays(found, schema=schema)
    return run


def encode(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text",
           then: dict[str, Callable[[pa.ListArray], pa.Array]] | None = None) -> DataFrame:
    """One row per document: its id and its token ids (``ids``) by the vocabulary file, which must drop
    white space between words and part letters from stops and commas. ``then`` names further text columns and
    what makes them from lists of ids, such as ``decoder(vocabulary)`` or ``ids_sha256``."""
    then = then or {}
    spark = docs.sparkSession
    numbers, key = T.ArrayType(T.IntegerType()), docs.schema[id].dataType
    schema = (T.StructType().add("block", "long").add("ids", T.ArrayType(key)).add("shape", "binary").add("data", "binary")
              .add("words", T.ArrayType(T.StringType())))
    folder = work_folder(spark, "words")
    (docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.spark_partition_id().cast("long").alias("task"))
     .mapInArrow(_split(to_arrow_schema(schema)), schema).write.option("compression", "zstd").parquet(folder))
    blocks = spark.read.schema(schema).parquet(folder)

    n_blocks = blocks.filter("words is not null").count()
    words = (blocks.filter("words is not null").select("block", "words")
             .mapInArrow(_dealt(max(GROUPS, n_blocks)), "group long, block long, places binary, words binary")
             # Packs are small for the work they are, so Spark would merge them into too few tasks.
             .repartition(max(default_parallelism(spark), n_blocks), "group").sortWithinPartitions("group")
             .mapInArrow(_encode(vocabulary), "block long, shape binary, data binary"))
    # Empty lists: Spark takes quadratic time to hand a batch of null ones to Python.
    words = words.select("block", F.lit(False).alias("is_text"), "shape", "data", F.array().cast(T.ArrayType(key)).alias("ids"))
    texts = blocks.filter("words is null").select("block", F.lit(True), "shape", "data", "ids")
    schema = T.StructType().add("id", key).add("ids", numbers)
    for name in then:
        schema.add(name, "string")
    # A partition per block: Spark would merge small ones, and a task takes all rows of its partition at once.
    return (words.union(texts).repartition(max(1, n_blocks), "block").sortWithinPartitions("block", "is_text")
            .mapInArrow(_positioned(to_arrow_schema(schema), list(then.values())), schema).withColumnRenamed("id", id))


@lru_cache(1)
def load_pieces(path: str) -> pa.Array:
    """The piece of every id, in order; null where the vocabulary has none."""
    tokenizer = load_tokenizer(path)
    if tokenizer.decoder is not None:
        raise ValueError(f"{path} names a decoder; only pieces joined by spaces are supported")
    return pa.array([tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values()) + 1)], pa.large_string())


def _joined(vocabulary: str, ids: pa.ListArray) -> pa.Array:
    pieces, numbers = load_pieces(vocabulary), pc.fill_null(ids.flatten(), -1).to_numpy()
    found = pieces.take(pa.array(numbers, mask=(numbers < 0) | (numbers >= len(pieces))))
    ends = np.append(0, np.cumsum(found.is_valid().to_numpy(zero_copy_only=False)))
    cuts = ends[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))]
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found.drop_null()), pa.scalar(" ", pieces.type))
    return pc.if_else(ids.is_valid(), texts, None).cast(pa.string())


def decoder(vocabulary: str) -> Callable[[pa.ListArray], pa.Array]:
    """What turns lists of ids into texts: their pieces joined by spaces."""
    return partial(_joined, vocabulary)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``: the pieces of the ids in column ``ids``, joined by spaces; special tokens stay. Ids that
    the vocabulary lacks are left out. Null ids give a null text."""
    make = decoder(vocabulary)

    @F.arrow_udf(T.StringType())
    def joined(numbers: pa.Array) -> pa.Array:
        return make(numbers)

    return tokens.withColumn(name, joined(F.col(ids)))


def ids_sha256(ids: pa.ListArray) -> pa.Array:
    """SHA-256 of lists of token ids as little-endian unsigned 32-bit integers, in lower-case hexadecimal."""
    data = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
    ends = 4 * np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))
    return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    tokens = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary,
                    then={"decoded": decoder(vocabulary), "ids_sha256": ids_sha256})
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
                         F.sha2("decoded", 256).alias("decoded_sha256"))
