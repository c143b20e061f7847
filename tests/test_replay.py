import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import project_time
from tidemark.sources.marks import MarkStore, instant_lit
from tidemark.sources.targets import Target


def _copy(spark, folder, name, source):
    target = Target(f"{folder}/{name}")
    spark.read.parquet(f"{source}/project_time_history.parquet").write.parquet(target.location)
    return target


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_spans_and_resume_equal_one_pass(spark, scratch, data_root):
    source = str(data_root / "sf0.001")
    raw = spark.read.parquet(f"{source}/project_time.parquet")
    one = project_time.replay_by_day(spark, raw, _copy(spark, scratch, "one", source),
                                     MarkStore(spark, f"{scratch}/m1"), days_per_append=None)
    monthly = project_time.replay_by_day(spark, raw, _copy(spark, scratch, "monthly", source),
                                         MarkStore(spark, f"{scratch}/m2"), days_per_append=150)
    assert _rows(one) == _rows(monthly)

    # A replay that stopped after the days before the cut, then resumed on the full source.
    target = _copy(spark, scratch, "resumed", source)
    marks = MarkStore(spark, f"{scratch}/m3")
    cut = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
    first = project_time.replay_by_day(spark, raw.where(F.col("extracted_at") < instant_lit(cut)), target, marks,
                                       days_per_append=200)
    second = project_time.replay_by_day(spark, raw, target, marks, days_per_append=200)
    assert _rows(first.unionByName(second)) == _rows(one)
    stamps = {r[0] for r in one.selectExpr("date_format(insert_date, 'HH:mm:ss')").collect()}
    assert stamps == {"00:00:00"}


def test_one_pass_equals_sequential_daily_loads(spark, scratch, data_root):
    """Brute force: load the days one after the other in plain Python and compare."""
    import hashlib

    import pandas as pd

    source = str(data_root / "odd")
    raw = spark.read.parquet(f"{source}/project_time.parquet")
    got = project_time.replay_by_day(spark, raw, _copy(spark, scratch, "seq", source),
                                     MarkStore(spark, f"{scratch}/m"), days_per_append=None)
    cols = project_time.COLUMNS
    pdf = raw.select(F.unix_micros("extracted_at").alias("us"), *cols).toPandas()
    stored = set(spark.read.parquet(f"{source}/project_time_history.parquet")
                 .select("Project_time_Data_sha").toPandas()["Project_time_Data_sha"])

    def sha(row):
        parts = [str(int(v)) if isinstance(v, float) else str(v) for v in row if v is not None and not pd.isna(v)]
        return hashlib.sha256("||".join(parts).encode("utf-8")).hexdigest()

    pdf["day"] = pdf["us"] // 86_400_000_000
    pdf["sha"] = [sha(r) for r in pdf[cols].astype(object).itertuples(index=False)]
    want = []
    for day in sorted(pdf["day"].unique()):
        batch = pdf[pdf["day"] == day]
        new = batch[~batch["sha"].isin(stored)]
        want += [(s, int(day) + 1) for s in new["sha"]]
        stored |= set(new["sha"])
    have = sorted((r[0], r[1] // 86_400_000_000) for r in
                  got.select("Project_time_Data_sha", F.unix_micros("insert_date")).collect())
    assert have == sorted(want)


def test_incremental_load_after_initial_load_appends_nothing(spark, scratch, data_root):
    raw = spark.read.parquet(str(data_root / "odd" / "project_time.parquet"))
    target = Target(f"{scratch}/fresh")
    first = project_time.initial_load(spark, raw, target, project_time.DEFAULT_AT, target_absent=True)
    assert first.count() == raw.count()
    assert project_time.load(spark, raw, target, project_time.DEFAULT_AT).count() == 0
