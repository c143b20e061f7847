"""Landing exported report files.

Exports are copied byte for byte from where they were written to a landing folder, as
``<landing>/<export_id>/<export_name>``, replacing what is there, and each copy yields a
receipt (bytes, SHA-256, error). The incremental variant lands only exports modified after the
last successful run's mark and stores the next mark once every copy succeeded.

The records of the files load into one reporting table; records and files that are broken go to a
side table with the reason, so that nothing disappears unseen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_folder
from tidemark.sources.csv_records import read_csv_contents
from tidemark.sources.files import land_files
from tidemark.sources.marks import instant_lit, max_instant
from tidemark.sources.tables import RawTables
from tidemark.sources.targets import Target, replace_table, stage

# The first record of every exported report.
EXPORT_HEADER = ["ref", "company", "date", "hours"]


def manifest(exports: DataFrame, landing: str) -> DataFrame:
    """(export_id, modified_at, source_uri, dest_uri) for exports that carry a ``source_uri``.

    A name that would leave its export's folder (holding a path separator, or empty, ``.`` or
    ``..``) gets no destination, so that row is reported as failed instead of being copied.
    """
    name = F.col("export_name")
    unsafe = (name.isNull() | name.contains("/") | name.isin("", ".", ".."))
    dest = F.when(~unsafe, F.concat(F.lit(landing.rstrip("/") + "/"), F.col("export_id").cast("string"),
                                    F.lit("/"), name))
    return exports.select("export_id", "modified_at", "source_uri", dest.alias("dest_uri"))


def land_exports(exports: DataFrame, landing: str, num_partitions: int | None = None) -> DataFrame:
    """Copy every export to the landing folder; one receipt per export."""
    receipts = land_files(manifest(exports, landing), num_partitions)
    return receipts.select("export_id", "dest_uri", "n_bytes", "sha256", "error")


def land_new_exports(exports: DataFrame, landing: str, marks=None, mark=None, mark_name: str = "report_exports",
                     num_partitions: int | None = None) -> DataFrame:
    """Land exports modified after the mark (all before the first run) and return their receipts
    with ``next_mark``, the greatest modification instant landed.

    The mark comes from ``marks`` (a :class:`~tidemark.sources.marks.MarkStore`) unless given.
    The next mark is stored only when every copy succeeded, so a failed copy is retried next run.
    """
    if marks is not None and mark is None:
        mark = marks.get(mark_name)
    if mark is not None:
        exports = exports.where(F.col("modified_at") > instant_lit(mark))
    upper = max_instant(exports, "modified_at")
    if upper is not None:
        exports = exports.where(F.col("modified_at") <= instant_lit(upper))
    receipts = land_files(manifest(exports, landing), num_partitions)
    nxt = upper if upper is not None else mark
    if marks is not None and nxt is not None:
        failed = receipts.where(F.col("error").isNotNull()).limit(1).count()
        if failed == 0:
            marks.put(mark_name, nxt)
    next_col = instant_lit(nxt) if nxt is not None else F.lit(None).cast("timestamp")
    return receipts.select("export_id", "n_bytes", "sha256", "error", next_col.alias("next_mark"))


def load_records(exports: DataFrame, records: Target, broken: Target) -> DataFrame:
    """Replace ``records`` with the records of all exports and ``broken`` with what could not be read
    (the bytes and a reason; see :func:`~tidemark.sources.csv_records.read_csv_contents`). Returns the
    records: export_id, record_no and the fields as text, unchanged. The files are parsed once."""
    parsed = stage(read_csv_contents(exports, "export_id", "content", EXPORT_HEADER), "export_records")
    good = parsed.filter("reason is null").drop("reason", "record")
    replace_table(good, records)
    replace_table(parsed.filter("reason is not null").select("export_id", "record_no", "reason", "record"), broken)
    return good


def load_exported_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The records of all exported report files, loaded into tables under ``out_dir`` (default: a fresh
    folder in the session's shared work folder)."""
    out_dir = out_dir or work_folder(spark, "export_records")
    return load_records(RawTables(spark, source_dir)("report_exports"), Target(f"{out_dir}/records"), Target(f"{out_dir}/broken"))
