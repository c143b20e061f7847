"""Near-duplicate documents: an exact Jaccard join of word shingles.

Documents link when their sets of five-word shingles have a similarity of 0.8 or more. The join
indexes a prefix of each set under one global order, rare shingles first:

- Rare shingles are indexed alone: as many as a document may lack in a partner, and one more.
- If a document has too few of them, its prefix extends into the frequent shingles, which are indexed as
  combinations of two neighbours in the order. A passage shared by many documents then brings together
  only those that consist of little else.

Documents with equal sets are one vertex of the graph. All sets with an index entry in common form a group:

1. Each set is compared with one representative of its groups. This connects most families of copies.
2. In groups that still hold several components, each set is compared with the one nearest to it.
3. What may still link across components is compared pair by pair.

Steps 2 and 3 leave out pairs that cannot link by their sizes or parity bitmaps, which bound from below how
many shingles two sets differ in. Links are verified on whole sets, so none is lost or invented.

Null and empty texts have no shingles and link with nothing; a text of fewer than five words is one
shingle. Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.joins import settled, sized
from tidemark.llm.words import FOLDED, HASHED_BYTES, mix, slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
# Linked: 100 * shared shingles >= MIN_PERCENT * shingles of either.
MIN_PERCENT = 80
# Shingles in more than this share of documents are frequent. At most twice the mean set size
# divided by this share can be, which bounds what every task holds.
FREQUENT_SHARE = 1 / 1000
# Shingles of the documents that are counted together, in memory.
BLOCK_SHINGLES = 2_500_000
# Larger groups are compared in tiles of about this many sets, each pair of tiles in one place.
TILE_SETS = 4096
# So many sets are compared with one copy of their representative.
HUB_SETS = 2000
# The longest parity bitmap of a set, and the longest that travels with each of its index entries. Up to
# these sizes a bitmap has a bit or two for each shingle.
PARITY_BITS = 65_536
ENTRY_BITS = 4096


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    words, counts = word_hashes(column, FOLDED)
    shingles, n_shingles = window_hashes(words, counts, SHINGLE_WORDS)
    word, at = 0, 0
    for n_words, n in zip(counts.tolist(), n_shingles.tolist(), strict=True):
        if n or not n_words:
            yield np.unique(shingles[at:at + n])
        else:
            yield window_hashes(words[word:word + n_words], np.array([n_words]), n_words)[0]
        word += n_words
        at += n


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def parity(shingles: np.ndarray, longest: int) -> bytes:
    """A bitmap of which places an odd number of shingles fall on. Two sets differ in at least as many
    shingles as their bitmaps in bits. The halves of a bitmap combine (xor) to the bitmap of half the size."""
    bits = min(longest, max(64, 1 << (len(shingles) - 1).bit_length())) if len(shingles) else 64
    places = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes()


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, key and bitmap; and the shingles that many documents of a block have."""
    names = ["id", "n", "key", "bits", "short", "shingle", "documents"]

    def frequent(sets: dict[int, np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate([np.empty(0, np.uint64), *sets.values()]), return_counts=True)
        many = n >= max(4, FREQUENT_SHARE / 2 * len(sets))
        rows = int(many.sum())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(rows, id_type), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.binary()), pa.nulls(rows, pa.binary()),
             pa.array(shingles[many].astype(np.int64)), pa.array(n[many].astype(np.int64))], names)

    block: dict[int, np.ndarray] = {}
    kind, held = None, 0
    for batch in batches:
        kind = batch.column(0).type
        for part in slices(batch, "text", HASHED_BYTES):
            n, keys, bits, short = [], [], [], []
            for own in shingle_sets(part.column("text")):
                n.append(len(own))
                keys.append(set_key(own))
                bits.append(parity(own, PARITY_BITS))
                short.append(parity(own, ENTRY_BITS))
                held += 0 if keys[-1] in block else len(own)
                block[keys[-1]] = own
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bits, pa.binary()), pa.array(short, pa.binary()),
                 pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.int64())], names)
            if held >= BLOCK_SHINGLES:
                yield frequent(block, kind)
                block, held = {}, 0
    if block:
        yield frequent(block, kind)


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of a set; and per entry the most shingles that a set can share which has no entry
    before it. ``frequent`` is ascending."""
    n = len(shingles)
    if n < 4:  # no other set can be similar enough
        return shingles[:0], np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    common = frequent[place] == shingles if len(frequent) else np.zeros(n, dtype=bool)
    rare = shingles[~common]
    lacking = n * (100 - MIN_PERCENT) // 100
    if len(rare) > lacking:
        return rare[:lacking + 1], np.full(lacking + 1, n)
    # A shingle that one side lacks breaks two pairs of neighbours, one that it adds breaks one.
    reach = 2 * n * (100 - MIN_PERCENT) // 100 - 2 * len(rare) + 2
    run = shingles[common][:reach]
    pairs = mix(run[:-1] * np.uint64(3) + mix(run[1:]))
    return np.concatenate([rare, pairs]), np.repeat([n, n - len(rare)], [len(rare), len(pairs)])


def _index(frequent: np.ndarray):
    """The signatures of every distinct set of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text", HASHED_BYTES):
                found, most, keys, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [], []
                for own in shingle_sets(part.column("text")):
                    if (key := set_key(own)) not in seen:
                        seen.add(key)
                        entries, bound = signatures(own, frequent)
                        found.append(entries)
                        most.append(bound)
                        keys.append(key)
                        sizes.append(len(own))
                times = [len(f) for f in found[1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).astype(np.int64)),
                     pa.array(np.repeat(np.array(keys, np.int64), times)),
                     pa.array(np.repeat(np.array(sizes, np.int32), times)),
                     pa.array(np.concatenate(most).astype(np.int32))], ["signature", "key", "n", "most"])
    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries that several sets have, each with the group's representative, the least key; from rows
    sorted by signature and key."""
    before, hub = None, 0  # the signature and representative of the row before
    held = np.empty((0, 4), np.int64)
    for batch in chain(batches, [None]):
        rows = held
        if batch is not None:
            new = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)]
            rows = np.concatenate([held, np.stack(new, axis=1)])
        if not len(rows):
            continue
        rows = rows[np.append(True, (np.diff(rows[:, :2], axis=0) != 0).any(axis=1))]
        first = np.append(rows[0, 0] != before, np.diff(rows[:, 0]) != 0)
        start = np.maximum.accumulate(np.where(first, np.arange(len(rows)), -1))
        hubs = np.where(start >= 0, rows[start, 1], hub)
        several = ~first
        several[:-1] |= ~first[1:]
        done = len(rows) - (batch is not None)  # what follows the last row is not known yet
        held = rows[done:]
        if done:
            before, hub = rows[done - 1, 0], hubs[done - 1]
            out = np.flatnonzero(several[:done])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(rows[out, i]) for i in range(4)), pa.array(hubs[out])], ["signature", "key", "n", "most", "hub"])


def _near_pairs(nearest: bool):
    """Pairs of one group, but of different components, that may link; from rows sorted by group. With
    ``nearest`` only one for each set: the one whose bitmap differs least."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        group, key, label, n, most = (rows.column(i).to_numpy() for i in range(5))
        bits = rows.column(5).to_pylist()
        words = np.array([len(b) // 8 for b in bits])
        maps: dict[int, np.ndarray] = {}

        def bitmaps(size: int) -> np.ndarray:
            """All bitmaps of ``size`` words or twice that, at this size."""
            if size not in maps:
                maps[size] = np.zeros((len(bits), size), np.uint64)
                for times in (1, 2):
                    own = np.flatnonzero(words == times * size)
                    parts = np.frombuffer(b"".join(bits[i] for i in own), "<u8").reshape(len(own), times, size)
                    maps[size][own] = np.bitwise_xor.reduce(parts, axis=1)
            return maps[size]

        least, partner = np.full(len(key), np.iinfo(np.int64).max), key.copy()
        pairs = [np.empty((0, 2), np.int64)]
        for step in range(1, len(key)):
            i = np.flatnonzero(group[step:] == group[:-step])
            if not len(i):
                break
            j = i + step
            may = (label[i] != label[j]) & ((100 + MIN_PERCENT) * np.minimum(most[i], most[j]) >= MIN_PERCENT * (n[i] + n[j]))
            i, j = i[may], j[may]
            differ, size = np.zeros(len(i), np.int64), np.minimum(words[i], words[j])
            for m in np.unique(size):
                own = np.flatnonzero(size == m)
                differ[own] = np.bitwise_count(bitmaps(m)[i[own]] ^ bitmaps(m)[j[own]]).sum(axis=1, dtype=np.int64)
            may = (100 + MIN_PERCENT) * differ <= (100 - MIN_PERCENT) * (n[i] + n[j])
            i, j, differ = i[may], j[may], differ[may]
            if nearest:
                for x, y in ((i, j), (j, i)):
                    closer = differ < least[x]
                    least[x[closer]], partner[x[closer]] = differ[closer], key[y[closer]]
            else:
                pairs.append(np.stack([key[i], key[j]], axis=1))
        found = np.stack([key, partner], axis=1)[partner != key] if nearest else np.concatenate(pairs)
        found = np.unique(np.sort(found, axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches(held + [batch] * (batch is not None)) if held or batch else None
            if rows is None or not len(rows):
                continue
            group = rows.column(0).to_numpy()
            done = len(rows) if batch is None else int(np.searchsorted(group, group[-1]))
            held = rows.slice(done).to_batches()
            if done:
                yield compare(rows.slice(0, done))
    return run


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that can link by their sizes and bitmaps."""
    for batch in batches:
        may = []
        for n, m, *bits in zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True):
            x, y = sorted((np.frombuffer(b, np.uint64) for b in bits), key=len)
            y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
            may.append(100 * min(n, m) >= MIN_PERCENT * max(n, m) and
                       (100 + MIN_PERCENT) * int(np.bitwise_count(x ^ y).sum()) <= (100 - MIN_PERCENT) * (n + m))
        yield batch.select(["a", "b"]).filter(pa.array(may, pa.bool_()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set with its key and the hub to compare it with."""
    for batch in batches:
        for part in slices(batch, "text", HASHED_BYTES):
            sets = list(shingle_sets(part.column("text")))
            keys = np.array([set_key(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("hub"), pa.array(keys), pa.array(keys != part.column("hub").to_numpy()),
                 pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64())), part.column("part")],
                ["hub", "key", "member", "shingles", "part"])


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets link."""
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= MIN_PERCENT * (len(x) + len(y) - shared)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each hub's set with those of its members, which follow it."""
    hub, own = None, np.empty(0, np.int64)
    for batch in batches:
        passed, ends = [], batch.column(3).offsets.to_numpy()
        shingles = batch.column(3).values.to_numpy()
        for row, (to, key, member) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)):
            values = shingles[ends[row]:ends[row + 1]]
            if not member:
                hub, own = to, values
            elif to == hub and similar(own, values):
                passed.append((to, key))
        pairs = np.array(passed, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _links(pairs: DataFrame, sizes: DataFrame, bitmaps: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` whose sets link. Only those that can by their bitmaps are compared. A set travels once for every hub (``a``) it meets; a hub with many
    partners travels once for each ``HUB_SETS`` of them."""
    of = lambda side: bitmaps.select(F.col("key").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))
    pairs = (pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
             .mapInArrow(_may_link, "a long, b long").checkpoint())
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / HUB_SETS).cast("int").alias("parts"))
    members = pairs.join(parts, "a").select(
        F.col("a").alias("hub"), F.col("b").alias("key"), F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"))
    hubs = parts.select(F.col("a").alias("hub"), F.col("a").alias("key"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    meets = members.union(hubs)
    # One document stands for all with the same set.
    stands = sizes.join(meets.select("key").distinct(), "key").groupBy("key").agg(F.min("id").alias("id"))
    meets, n = settled(meets.join(stands, "key").select("id", "hub", "part"))
    return (texts.join(sized(meets, n), "id").select("hub", "text", "part")
            .mapInArrow(_sets, "hub long, key long, member boolean, shingles array<long>, part int")
            .repartition("hub", "part").sortWithinPartitions("hub", "part", "member")
            .mapInArrow(_linked, "a long, b long").distinct().checkpoint())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex of ``links`` (``a``, ``b``), as ``key`` and ``label``.

    Labels spread to neighbours and then jump to their own label's label, so the number of rounds
    grows with the logarithm of the longest path.
    """
    links = links.checkpoint()
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("least")).select(
        "key", F.least("key", "least").alias("label")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("key").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("key")).agg(F.min("label").alias("near")))
        spread = labels.join(near, "key").select("key", F.least("label", "near").alias("next"), "label")
        target = labels.select(F.col("key").alias("next"), F.col("label").alias("jump"))
        moved = spread.join(target, "next").select(
            "key", F.least("next", "jump").alias("label"), (F.least("next", "jump") != F.col("label")).alias("changed"))
        moved = moved.checkpoint()
        labels = moved.select("key", "label")
        if moved.filter("changed").isEmpty():
            return labels


def _with_hubs(groups: DataFrame) -> DataFrame:
    """Each set with the representative that it has most groups in common with."""
    met = groups.filter("key != hub").groupBy("key", "hub").count()
    return met.groupBy("key").agg(F.max(F.struct("count", "hub")).alias("best")).select(
        F.col("best.hub").alias("a"), F.col("key").alias("b"))


def _across(groups: DataFrame, labels: DataFrame, bitmaps: DataFrame, nearest: bool) -> DataFrame:
    """Pairs that may link in groups that still hold several components."""
    told = groups.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    mixed = (told.groupBy("signature").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("sets"))
             .filter("x != y").select("signature", F.ceil(F.col("sets") / TILE_SETS).cast("int").alias("tiles")))
    tile, other = F.pmod(F.xxhash64("key"), "tiles").cast("int"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    rows = told.join(mixed, "signature").withColumn("tile", tile).withColumn("other", other)
    group = F.xxhash64("signature", F.least("tile", "other"), F.greatest("tile", "other"))
    return (rows.select(group.alias("group"), "key", "label", "n", "most")
            .join(bitmaps.select("key", "short"), "key").select("group", "key", "label", "n", "most", "short")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(_near_pairs(nearest), "a long, b long").distinct())


def set_components(docs: DataFrame, id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Per row of ``docs``: ``id``, its set's size ``n`` and ``key``; and the ``label`` of linked keys."""
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    surveyed = texts.mapInArrow(_survey, T.StructType([
        T.StructField("id", docs.schema[id].dataType),
        *T._parse_datatype_string("n long, key long, bits binary, short binary, shingle long, documents long").fields])).checkpoint()
    sizes = surveyed.filter("key is not null").select("id", "n", "key")
    least = FREQUENT_SHARE / 2 * sizes.count()
    counted = surveyed.filter("shingle is not null").groupBy("shingle").agg(F.sum("documents").alias("documents"))
    frequent = counted.filter(F.col("documents") >= max(16, least)).select("shingle").toArrow()
    frequent = np.sort(frequent.column(0).to_numpy().astype(np.uint64))

    groups = (texts.select("text").mapInArrow(_index(frequent), "signature long, key long, n int, most int")
              .repartition("signature").sortWithinPartitions("signature", "key")
              .mapInArrow(_groups, "signature long, key long, n long, most long, hub long").checkpoint())
    compared = _with_hubs(groups).checkpoint()
    bitmaps = surveyed.filter("key is not null").select("key", "n", "bits", "short").dropDuplicates(["key"])
    links = _links(compared, sizes, bitmaps, texts)
    labels = connected_components(links)
    for nearest in (True, False):
        ordered = compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        left = _across(groups, labels, bitmaps, nearest).join(ordered, ["a", "b"], "left_anti").checkpoint()
        if not left.isEmpty():
            compared, links = compared.union(left), links.union(_links(left, sizes, bitmaps, texts))
            labels = connected_components(links)
    return sizes, labels


def near_duplicate_components(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id among the
    documents that links reach from it."""
    sizes, labels = set_components(docs, id, text)
    told = sizes.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key")).checkpoint()
    first, n = settled(told.filter("n > 0").groupBy("label").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
                       .filter("rows > 1").select("label", "first"))
    return told.join(sized(first, n), "label", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("first", "id")).otherwise(F.col("id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each component, that with the smallest id. All
    columns stay; documents without words stay too. ``id`` identifies a row."""
    dropped, n = settled(near_duplicate_components(docs.select(id, text), id, text)
                         .filter(F.col(id) != F.col("component_id")).select(F.col(id).alias("dropped id")))
    return docs.join(sized(dropped, n), F.col(id) == F.col("dropped id"), "left_anti")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
