"""Loads whose source changes while they run, and refreshes that fail in part."""

import pytest

from tidemark.operators import changes
from tidemark.operators.schema import resolve_choice
from tidemark.plans import timesheets
from tidemark.plans.exports import manifest
from tidemark.sources.files import copy_file
from tidemark.sources.marks import MarkStore
from tidemark.sources.targets import Target


@pytest.mark.parametrize("max_broadcast_bytes", [0, changes.PROBE_BROADCAST_BYTES])
def test_rows_that_arrive_during_a_load_wait_for_the_next(spark, scratch, monkeypatch, max_broadcast_bytes):
    source, target = f"{scratch}/source", Target(f"{scratch}/target")
    row = lambda *ids: spark.createDataFrame([(i, f"r{i}") for i in ids], "id long, name string")
    row(1, 2).write.parquet(source)
    hashed = changes.with_fingerprint(row(1, 2, 3, 4), "sha")
    changes.with_load_time(hashed.select("sha", "id", "name"), "insert_date", "2024-01-01T00:00:00+00:00").write.parquet(target.location)
    stage = changes.stage
    grown = []

    def stage_then_grow(df, purpose, **options):
        out = stage(df, purpose, **options)
        if not grown:
            grown.append(row(3, 4).write.mode("append").parquet(source))
        return out

    monkeypatch.setattr(changes, "stage", stage_then_grow)
    delta = changes.append_new_rows(spark, spark.read.parquet(source), target, "sha", max_broadcast_bytes=max_broadcast_bytes)
    assert delta.count() == 0
    assert spark.read.parquet(target.location).count() == 4


def test_a_failed_target_stops_the_refresh_query(spark, data_root, scratch, monkeypatch):
    from tidemark.operators import routing

    replace = routing.replace_table

    def fail_for_bank(rows, target):
        if "bank" in target.location.lower():
            raise OSError("disk full")
        replace(rows, target)

    monkeypatch.setattr(routing, "replace_table", fail_for_bank)
    with pytest.raises(timesheets.RefreshFailed, match="disk full"):
        timesheets.refresh_vertical_timesheets(spark, str(data_root / "sf0.001"), f"{scratch}/out")


def test_an_unreadable_mark_store_is_not_a_first_run(spark, scratch):
    assert MarkStore(spark, f"{scratch}/none").get("x") is None
    with open(f"{scratch}/marks.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception, match="marks.parquet"):
        MarkStore(spark, f"{scratch}/marks.parquet").get("x")


def test_text_after_a_json_object_is_not_json(spark):
    rows = ['{"ref": 5}', '{"ref": 5} trailing', '{"ref": 5}, {"ref": 6}', ' {"ref": 5} ', None]
    df = resolve_choice(spark.createDataFrame([(r,) for r in rows], "v string"), "v", ["bigint"], "$.ref")
    assert [r.v_bigint for r in df.collect()] == [5, None, None, 5, None]


def test_export_names_with_a_backslash_or_of_full_length_land(spark, scratch):
    frame = spark.createDataFrame([(1, "a\\b.csv", None, "s")], "export_id long, export_name string, modified_at timestamp, source_uri string")
    assert manifest(frame, "/land").first().dest_uri == "/land/1/a\\b.csv"
    with open(f"{scratch}/source", "w") as f:
        f.write("x")
    assert copy_file(f"{scratch}/source", f"{scratch}/out/{'n' * 255}")[0] == 1
