"""WARC archives: writing pages with repeats as revisit records, and reading archives in parallel.

An archive has no index, so a task that starts inside a file must find where a record begins, and the
version line that starts a record can also stand inside a payload. Reading therefore takes two passes:

1. Tasks scan byte ranges for version lines. Each is a candidate and names the offset where its
   successor must start. Following successors within a range gives the first offset beyond it.
2. Pointer jumping from the start of each file combines these steps, so the number of rounds grows with
   the logarithm of a file's ranges. Only ranges reached this way have an entry, and tasks read records
   from there. Whatever a payload contains is skipped as part of its record.

Null payloads are empty and null URLs are left out. An empty folder holds no records. Where a record should
start but none can be read, reading fails and names the file and the offset, so that none is lost unseen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.joins import settled, sized
from tidemark.session import work_folder
from tidemark.sources.files import filesystem_for

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
RANGE_BYTES = 32 * 1024 * 1024
READ_BYTES = 1024 * 1024
# Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000

# Archives may follow any version 1.x of the format; all version lines are equally long.
START = re.compile(rb"WARC/1\.[0-9]\r\n")
# A version line and whole header lines, with lines that continue the one before.
HEADER = re.compile(START.pattern + rb"(?:[^:\r\n \t][^:\r\n]*+:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)*+")
LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)[ \t]*(?=\r\n)", re.I)
FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.M)

RECORD_TYPE = ("record_type string, record_id string, refers_to string, target_uri string, "
               "payload_digest string, payload_length long, payload binary")


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per page to new files in ``folder``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, that with the largest id is a response
    and the others are revisits of it, without their payload.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    pages = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), body.alias("body"),
                         F.octet_length(body).cast("long").alias("size"), F.sha1(body.cast("binary")).alias("digest"))
    first, n = settled(pages.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                       .agg(F.max("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    pages = pages.join(sized(first, n), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")), F.lit(""))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    stored = F.when(revisit, F.lit("")).otherwise(F.col("body"))
    record = F.concat(
        F.lit(VERSION.decode()), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")), line("WARC-Refers-To", F.when(revisit, name("first"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "%0A")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(stored) + len(http)).cast("string")), F.lit("\r\n" + http), stored)
    record_end = END.decode()
    pages.select(record.alias("value")).write.option("lineSep", record_end).text(folder)


class _Reader:
    """Random reads from one file through a buffer."""

    def __init__(self, uri: str):
        filesystem, path = filesystem_for(uri)
        self.file = filesystem.open_input_file(path)
        self.size = self.file.size()
        self.start, self.data = 0, b""

    def read(self, start: int, n: int) -> bytes:
        if not self.start <= start <= start + n <= self.start + len(self.data):
            self.start, self.data = start, self.file.read_at(min(max(n, READ_BYTES), max(self.size - start, 0)), start)
        return self.data[start - self.start:start - self.start + n]

    def header(self, start: int) -> tuple[bytes, int, int] | None:
        """The header of the record at ``start``, where its block starts, and where the next record does;
        None if no record starts there. A header may have any length."""
        n = 4096
        while True:
            data = self.read(start, n)
            end = data.find(END)
            lines = (end if end >= 0 else data.rfind(b"\r\n")) + 2
            found = HEADER.match(data, 0, lines)
            if found is None or found.end() < lines or (end < 0 and start + n >= self.size):
                return None
            if end >= 0:
                break
            n *= 4
        length = LENGTH.search(data, 0, end + 2)
        if not length:
            return None
        block = start + end + len(END)
        return data[:end + 2], block, block + int(length[1]) + len(END)


def _scan(range_bytes: int):
    """For each candidate in a range of a file, the first offset beyond the range that it leads to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                reader = _Reader(path)
                end = min(start + range_bytes, reader.size)
                found, at = [], start
                while at < end:
                    data = reader.read(at, min(READ_BYTES, end - at) + len(VERSION) - 1)
                    found += [at + m.start() for m in START.finditer(data)]
                    at += READ_BYTES
                leads: dict[int, int] = {}
                for offset in reversed(found):
                    if (header := reader.header(offset)) is not None:
                        beyond = header[2] if header[2] >= end else leads.get(header[2])
                        if beyond is not None:
                            leads[offset] = beyond
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(leads), pa.string()), pa.array(list(leads), pa.int64()),
                     pa.array(list(leads.values()), pa.int64())], ["path", "offset", "beyond"])
    return run


def _records(range_bytes: int):
    """All records from an entry to the end of its range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string()) for n in ("record_type", "record_id", "refers_to", "target_uri", "payload_digest")]
                           + [("payload_length", pa.int64()), ("payload", pa.binary())])
        names = (b"warc-type", b"warc-record-id", b"warc-refers-to", b"warc-target-uri", b"warc-payload-digest")
        for batch in batches:
            for path, at in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                reader, rows, size = _Reader(path), [], 0
                end = min((at // range_bytes + 1) * range_bytes, reader.size)
                while at < end:
                    header = reader.header(at)
                    if header is None or header[2] - len(END) > reader.size:
                        raise ValueError(f"{path}: no whole WARC record at offset {at}")
                    text, block, following = header
                    fields = {k.strip().lower(): v.strip() for k, v in FIELD.findall(text)}
                    content = reader.read(block, following - len(END) - block)
                    if fields.get(b"content-type", b"").startswith(b"application/http"):
                        content = content.partition(END)[2]
                    is_revisit = fields.get(b"warc-type") == b"revisit"
                    length = int(fields.get(b"payload-length", b"0")) if is_revisit else len(content)
                    values = [fields[n].decode("utf-8", "replace") if n in fields else None for n in names]
                    rows.append([*values, length, None if is_revisit else content])
                    size += len(content)
                    at = following
                    if size > 8 * READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
    return run


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all uncompressed archives in ``folder``; revisits have no payload.

    ``payload_length`` is that of the whole payload, for revisits as their header gives it.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").filter("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    steps = ranges.repartition(tasks).mapInArrow(_scan(range_bytes), "path string, offset long, beyond long").checkpoint()
    reached = files.select("path", F.lit(0).cast("long").alias("offset"))
    longest = files.agg(F.max("length")).first()[0] or 0
    for _ in range((longest // range_bytes).bit_length()):
        further = reached.join(steps, ["path", "offset"]).select("path", F.col("beyond").alias("offset"))
        reached = reached.union(further).distinct().checkpoint()
        then = steps.select("path", F.col("offset").alias("beyond"), F.col("beyond").alias("last"))
        steps = steps.join(then, ["path", "beyond"]).select("path", "offset", F.col("last").alias("beyond")).checkpoint()
    return reached.repartition(tasks).mapInArrow(_records(range_bytes), RECORD_TYPE)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the crawled pages and list the archives' records: size and digest of each page's payload,
    and for repeats the page that holds it."""
    folder = work_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    records = read_archives(spark, folder)
    digest = F.when(F.col("payload").isNull(), F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("payload"))
    return records.select(page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
                          digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
