import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tidemark.sources.files import land_files
from tidemark.sources.marks import MarkStore, read_incremental

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_marks_read_only_new_rows(spark, scratch):
    rows = [(i, T0 + dt.timedelta(hours=i)) for i in range(3)]
    store = MarkStore(spark, f"{scratch}/marks")
    df = spark.createDataFrame(rows, "id bigint, at timestamp")
    got, nxt = read_incremental(df, "at", store.get("t"))
    assert got.count() == 3
    store.put("t", nxt)
    got, nxt2 = read_incremental(df, "at", store.get("t"))
    assert got.count() == 0 and nxt2 == nxt
    more = spark.createDataFrame(rows + [(i, T0 + dt.timedelta(hours=i)) for i in (3, 4)], "id bigint, at timestamp")
    got, nxt3 = read_incremental(more, "at", store.get("t"))
    assert sorted(r[0] for r in got.collect()) == [3, 4]
    assert nxt3 == T0 + dt.timedelta(hours=4)


def test_mark_stays_when_write_fails(spark, scratch):
    store = MarkStore(spark, f"{scratch}/marks")
    store.put("t", T0)
    df = spark.createDataFrame([(1, T0 + dt.timedelta(days=1))], "id bigint, at timestamp")
    rows, nxt = read_incremental(df, "at", store.get("t"))
    with pytest.raises(Exception):
        rows.write.parquet(f"{scratch}/no\0good")
        store.put("t", nxt)
    assert store.get("t") == T0


def test_land_files_byte_for_byte(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    # Made-up file contents for the test, including bytes that are not valid UTF-8.
    contents = {
        "empty.csv": b"",
        "with space.csv": b"a,b\r\n1,2\r\n",
        "_leading.csv": b"\xef\xbb\xbfx\r\n",
        "bad utf8.csv": b"\xff\xfe\x00bad\r\n",
        "100%20 done#1.csv": b"z\r\n",
    }
    for name, data in contents.items():
        with open(f"{src}/{name}", "wb") as fh:
            fh.write(data)
    dest = f"{scratch}/dest"
    os.makedirs(dest)
    with open(f"{dest}/empty.csv", "wb") as fh:
        fh.write(b"old contents")
    # Half the rows name their files as file: URIs, the way Spark prints local paths.
    uri = lambda path, i: f"file:{path}" if i % 2 else path
    manifest = spark.createDataFrame(
        [(uri(f"{src}/{n}", i), f"{dest}/{n}") for i, n in enumerate(contents)]
        + [(f"{src}/missing.csv", f"file:{dest}/missing.csv")],
        "source_uri string, dest_uri string")
    receipts = {r["dest_uri"]: r for r in land_files(manifest, num_partitions=3).collect()}
    for name, data in contents.items():
        r = receipts[f"{dest}/{name}"]
        assert r["error"] is None and r["n_bytes"] == len(data)
        assert r["sha256"] == hashlib.sha256(data).hexdigest()
        with open(f"{dest}/{name}", "rb") as fh:
            assert fh.read() == data
    missing = receipts[f"file:{dest}/missing.csv"]
    assert missing["error"] and missing["n_bytes"] is None and missing["sha256"] is None
    assert not [n for n in os.listdir(dest) if n.startswith(".landing-")]


def test_process_new_files_runs_each_file_once(spark, scratch):
    from tidemark.sources.marks import process_new_files

    seen = []
    schema = "id bigint"
    spark.createDataFrame([(1,), (2,)], schema).write.parquet(f"{scratch}/in/a")
    handle = lambda df, batch_id: seen.extend(r[0] for r in df.collect())
    process_new_files(spark, f"{scratch}/in/a", spark.read.parquet(f"{scratch}/in/a").schema, f"{scratch}/ck", handle)
    process_new_files(spark, f"{scratch}/in/a", spark.read.parquet(f"{scratch}/in/a").schema, f"{scratch}/ck", handle)
    spark.createDataFrame([(3,)], schema).write.mode("append").parquet(f"{scratch}/in/a")
    process_new_files(spark, f"{scratch}/in/a", spark.read.parquet(f"{scratch}/in/a").schema, f"{scratch}/ck", handle)
    assert sorted(seen) == [1, 2, 3]


def test_land_new_exports_advances_mark_only_after_success(spark, scratch):
    from tidemark.plans.exports import land_new_exports

    src = f"{scratch}/exports"
    os.makedirs(src)
    rows = []
    for i, name in enumerate(["a b.csv", "_c.csv"]):
        with open(f"{src}/{i}", "wb") as fh:
            fh.write(b"x,y\r\n" * (i + 1))
        rows.append((i, name, T0 + dt.timedelta(days=i), f"{src}/{i}"))
    schema = "export_id bigint, export_name string, modified_at timestamp, source_uri string"
    marks = MarkStore(spark, f"{scratch}/marks")
    first = land_new_exports(spark.createDataFrame(rows, schema), f"{scratch}/landing", marks=marks)
    assert first.count() == 2 and first.where("error IS NOT NULL").count() == 0
    assert marks.get("report_exports") == T0 + dt.timedelta(days=1)
    again = land_new_exports(spark.createDataFrame(rows, schema), f"{scratch}/landing", marks=marks)
    assert again.count() == 0
    # A new export whose source file is missing: reported, and the mark stays where it was.
    broken = rows + [(9, "gone.csv", T0 + dt.timedelta(days=5), f"{src}/missing")]
    out = land_new_exports(spark.createDataFrame(broken, schema), f"{scratch}/landing", marks=marks)
    assert [r["export_id"] for r in out.where("error IS NOT NULL").collect()] == [9]
    assert marks.get("report_exports") == T0 + dt.timedelta(days=1)


def test_route_new_entries_moves_the_mark_after_the_append(spark, scratch, data_root):
    from tidemark.plans import timesheets

    raw = spark.read.parquet(str(data_root / "sf0.001" / "timesheet_entries.parquet"))
    marks = MarkStore(spark, f"{scratch}/marks")
    cut = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    early = raw.where(F.col("loaded_at") < F.lit(cut))
    first = timesheets.route_new_entries(spark, early, f"{scratch}/tables", marks).count()
    assert marks.get("timesheet_entries") < cut
    second = timesheets.route_new_entries(spark, raw, f"{scratch}/tables", marks).count()
    assert timesheets.route_new_entries(spark, raw, f"{scratch}/tables", marks).count() == 0
    routed = timesheets.route_rows(raw, "vertical", timesheets.VERTICAL_ROUTES, ["time_entry_id"]).count()
    assert first + second == routed == spark.read.parquet(f"{scratch}/tables").count()
    before = marks.get("timesheet_entries")
    # An unwritable tables folder (a plain file stands in its place): the mark stays.
    with open(f"{scratch}/blocked", "w") as fh:
        fh.write("not a folder")
    later = raw.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 3650 DAYS"))
    with pytest.raises(Exception):
        timesheets.route_new_entries(spark, later, f"{scratch}/blocked", marks)
    assert marks.get("timesheet_entries") == before


def test_export_names_cannot_leave_the_landing_folder(spark, scratch):
    from tidemark.plans.exports import land_exports

    with open(f"{scratch}/src.csv", "wb") as fh:
        fh.write(b"a\r\n")
    # Made-up hostile export names for the test.
    names = ["fine name.csv", "../../escape.csv", "a/b.csv", "..", ""]
    rows = [(i, n, T0, f"{scratch}/src.csv") for i, n in enumerate(names)]
    exports = spark.createDataFrame(rows, "export_id bigint, export_name string, modified_at timestamp, source_uri string")
    receipts = {r["export_id"]: r for r in land_exports(exports, f"{scratch}/landing").collect()}
    assert receipts[0]["error"] is None and receipts[0]["n_bytes"] == 3
    assert all(receipts[i]["error"] and receipts[i]["dest_uri"] is None for i in range(1, 5))
    assert not os.path.exists(f"{scratch}/escape.csv") and sorted(os.listdir(f"{scratch}/landing")) == ["0"]


def test_process_new_files_repeats_a_failed_run(spark, scratch):
    from tidemark.sources.marks import process_new_files

    spark.createDataFrame([(1,), (2,)], "id bigint").write.parquet(f"{scratch}/in")
    schema = spark.read.parquet(f"{scratch}/in").schema

    def failing(df, batch_id):
        raise RuntimeError("downstream write failed (simulated)")

    with pytest.raises(Exception):
        process_new_files(spark, f"{scratch}/in", schema, f"{scratch}/ck", failing)
    seen = []
    process_new_files(spark, f"{scratch}/in", schema, f"{scratch}/ck", lambda df, b: seen.extend(r[0] for r in df.collect()))
    assert sorted(seen) == [1, 2]
