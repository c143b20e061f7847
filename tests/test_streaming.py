import os
from pathlib import Path

from pyspark.sql import functions as F

from tidemark.streaming import timesheets as streaming_timesheets


def test_restart_neither_loses_nor_repeats(spark, scratch, data_root):
    raw = spark.read.parquet(str(data_root / "sf0.001" / "timesheet_entries.parquet"))
    src = f"{scratch}/incoming"
    parts = raw.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.parquet(f"{src}/a")
    tables, ckpt = f"{scratch}/tables", f"{scratch}/ckpt"
    q = streaming_timesheets.start(spark, f"{src}/a", raw.schema, tables, ckpt)
    q.awaitTermination()
    first = streaming_timesheets.routed_so_far(spark, tables).count()
    # Restart on the same checkpoint: nothing new, nothing repeated.
    q = streaming_timesheets.start(spark, f"{src}/a", raw.schema, tables, ckpt)
    q.awaitTermination()
    assert streaming_timesheets.routed_so_far(spark, tables).count() == first
    # More files arrive; the restarted stream picks up only those.
    parts[1].write.mode("append").parquet(f"{src}/a")
    q = streaming_timesheets.start(spark, f"{src}/a", raw.schema, tables, ckpt)
    q.awaitTermination()
    got = streaming_timesheets.routed_so_far(spark, tables)
    routed = raw.where(F.col("vertical").isin("APAC Continuous Compliance", "US Tech/BPO/Payments/Retail",
                                              "APAC Bank/Payments/BPO/Tech/Retail", "Bank", "SOC-ISO", "HITRUST",
                                              "Pro Services", "US CSP"))
    assert got.count() == routed.count()
    assert got.select("time_entry_id", "loaded_at").exceptAll(routed.select("time_entry_id", "loaded_at")).count() == 0


def test_streaming_load_appends_each_row_once_across_replays(spark, scratch, data_root):
    import shutil

    from tidemark.streaming import project_time as streaming_project_time
    from tidemark.sources.targets import Target

    source = str(data_root / "sf0.001")
    raw = spark.read.parquet(f"{source}/project_time.parquet")
    spark.read.parquet(f"{source}/project_time_history.parquet").write.parquet(f"{scratch}/target")
    target = Target(f"{scratch}/target")
    before = spark.read.parquet(target.location).count()
    raw.write.parquet(f"{scratch}/in")
    q = streaming_project_time.start(spark, f"{scratch}/in", raw.schema, target, f"{scratch}/ck", f"{scratch}/deltas",
                                     "2024-01-01T00:00:00+00:00")
    q.awaitTermination()
    appended = streaming_project_time.appended(spark, f"{scratch}/deltas").count()
    assert spark.read.parquet(target.location).count() == before + appended
    # Replay the last batch as after a failure before its commit: the checkpoint forgets it.
    shutil.rmtree(f"{scratch}/ck/commits")
    q = streaming_project_time.start(spark, f"{scratch}/in", raw.schema, target, f"{scratch}/ck", f"{scratch}/deltas",
                                     "2024-01-01T00:00:00+00:00")
    q.awaitTermination()
    assert spark.read.parquet(target.location).count() == before + appended
    assert streaming_project_time.appended(spark, f"{scratch}/deltas").count() == appended


def test_streaming_batches_equal_sequential_loads(spark, scratch, data_root):
    from tidemark.plans import project_time
    from tidemark.sources.targets import Target
    from tidemark.streaming import project_time as streaming_project_time

    source = str(data_root / "odd")
    raw = spark.read.parquet(f"{source}/project_time.parquet")
    history = spark.read.parquet(f"{source}/project_time_history.parquet")
    cuts = ["2023-01-01", "2024-01-01"]
    parts = [raw.where(F.col("extracted_at") < cuts[0]),
             raw.where((F.col("extracted_at") >= cuts[0]) & (F.col("extracted_at") < cuts[1])),
             raw.where(F.col("extracted_at") >= cuts[1])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/in/{i}")
    files = sorted(str(p) for p in __import__("pathlib").Path(f"{scratch}/in").glob("*/part-*.parquet"))
    for i, f in enumerate(files):
        os.rename(f, f"{scratch}/in/batch-{i}.parquet")

    history.write.parquet(f"{scratch}/streamed")
    q = streaming_project_time.start(spark, f"{scratch}/in", raw.schema, Target(f"{scratch}/streamed"),
                                     f"{scratch}/ck", f"{scratch}/deltas", "2024-01-01T00:00:00+00:00",
                                     max_files_per_trigger=1, file_glob="batch-*.parquet")
    q.awaitTermination()
    got = streaming_project_time.appended(spark, f"{scratch}/deltas")

    history.write.parquet(f"{scratch}/sequential")
    want = None
    for i in range(3):
        step = project_time.load(spark, spark.read.parquet(f"{scratch}/in/batch-{i}.parquet"),
                                 Target(f"{scratch}/sequential"), "2024-01-01T00:00:00+00:00")
        want = step if want is None else want.unionByName(step)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_routing_streams_a_table_stored_as_a_folder(spark, scratch):
    texts = [c for c in streaming_timesheets.COLUMNS if c not in ("time_entry_id", "loaded_at", "date", "cert_date")]
    verticals = ["Bank", "HITRUST", "Unknown", None] * 3
    raw = spark.createDataFrame(list(enumerate(verticals)), "time_entry_id long, vertical string").select(
        "*", F.lit("2023-01-01").cast("timestamp").alias("loaded_at"), *(F.lit("2023-01-01").cast("date").alias(c) for c in ("date", "cert_date")),
        *(F.lit("x").alias(c) for c in texts if c != "vertical"))
    raw.repartition(3).write.parquet(f"{scratch}/raw/timesheet_entries.parquet")
    raw.coalesce(1).write.parquet(f"{scratch}/part")
    os.mkdir(f"{scratch}/single")
    os.link(next(str(p) for p in Path(f"{scratch}/part").glob("part-*.parquet")), f"{scratch}/single/timesheet_entries.parquet")
    for folder in ("raw", "single"):
        routed = streaming_timesheets.streaming_timesheet_routing(spark, f"{scratch}/{folder}").collect()
        assert sorted(r.time_entry_id for r in routed) == [0, 1, 4, 5, 8, 9]
