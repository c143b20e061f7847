"""Landing files: copying many files byte for byte, spread over the executors.

A manifest row names a source and a destination. Each task streams its files from source to a
temporary name beside the destination, hashing the bytes as they pass, then renames the
temporary file over the destination. File contents never pass through the Spark driver, an
empty file is copied like any other, and a retried task simply copies again. A row whose copy
fails gets an error and NULL size and hash; the other rows are unaffected.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.session import default_parallelism, describe
from tidemark.sources.targets import stage

CHUNK_BYTES = 8 * 1024 * 1024

RECEIPT_FIELDS = [
    T.StructField("n_bytes", T.LongType(), True),
    T.StructField("sha256", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
]


# Hadoop's names for S3 -> the scheme pyarrow understands.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def filesystem_for(uri: str):
    """(pyarrow filesystem, path) for a plain path, a ``file:`` URI or an object-store URI
    (``s3://``, and Hadoop's ``s3a://``/``s3n://``, ``gs://``, ``hdfs://``, ...)."""
    from pyarrow import fs as pafs

    # Paths are taken verbatim (Spark does not percent-encode them), so names holding "%20",
    # "#" or "?" keep them; only the scheme is looked at.
    if uri.startswith("file://"):
        return pafs.LocalFileSystem(), uri[len("file://"):]
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri[len("file:"):]
    scheme, sep, rest = uri.partition("://")
    if not sep:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(f"{_SCHEME_ALIASES.get(scheme, scheme)}://{rest}")


def copy_file(source_uri: str, dest_uri: str) -> tuple[int, str]:
    """Copy one file unchanged via a temporary name; return (bytes copied, SHA-256 hex)."""
    src_fs, src_path = filesystem_for(source_uri)
    dst_fs, dst_path = filesystem_for(dest_uri)
    parent, _ = posixpath.split(dst_path)
    if parent:
        dst_fs.create_dir(parent, recursive=True)
    tmp_path = posixpath.join(parent, f".landing-{uuid.uuid4().hex}")
    digest = hashlib.sha256()
    n = 0
    try:
        with src_fs.open_input_stream(src_path) as src, dst_fs.open_output_stream(tmp_path) as dst:
            while True:
                chunk = src.read(CHUNK_BYTES)
                if not chunk:
                    break
                digest.update(chunk)
                dst.write(chunk)
                n += len(chunk)
        dst_fs.move(tmp_path, dst_path)
    except BaseException:
        try:
            dst_fs.delete_file(tmp_path)
        except Exception:
            pass
        raise
    return n, digest.hexdigest()


def _copy_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources = batch.column("source_uri").to_pylist()
        dests = batch.column("dest_uri").to_pylist()
        sizes, digests, errors = [], [], []
        for src, dst in zip(sources, dests):
            try:
                if src is None:
                    raise ValueError("no source_uri")
                if dst is None:
                    raise ValueError("no dest_uri (missing or unsafe destination name)")
                n, h = copy_file(src, dst)
                sizes.append(n)
                digests.append(h)
                errors.append(None)
            except Exception as err:
                sizes.append(None)
                digests.append(None)
                errors.append(f"{type(err).__name__}: {err}")
        cols = {name: batch.column(name) for name in batch.schema.names}
        cols["n_bytes"] = pa.array(sizes, pa.int64())
        cols["sha256"] = pa.array(digests, pa.string())
        cols["error"] = pa.array(errors, pa.string())
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def land_files(manifest: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Copy every (``source_uri``, ``dest_uri``) of ``manifest``; return one receipt per row.

    The receipt keeps the manifest's columns and adds ``n_bytes``, ``sha256`` and ``error``. The
    manifest is spread round-robin over ``num_partitions`` tasks (default: twice the session's
    parallelism), and the receipts are staged once on shared storage, so reading them again never
    repeats the copies.
    """
    spark = manifest.sparkSession
    n = num_partitions or max(1, default_parallelism(spark) * 2)
    out_schema = T.StructType(list(manifest.schema.fields) + RECEIPT_FIELDS)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(out_schema)
    describe(spark, "land files")
    receipts = manifest.repartition(n).mapInArrow(lambda it: _copy_batches(it, arrow_schema), out_schema)
    return stage(receipts, "receipts")
