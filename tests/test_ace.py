from pyspark.sql import functions as F

from tidemark.plans import ace
from tidemark.sources.tables import RawTables
from tidemark.sources.targets import Target


def _history_copy(spark, source, folder):
    target = Target(f"{folder}/ace")
    spark.read.parquet(f"{source}/ace_config_history.parquet").write.parquet(target.location)
    return target


def test_two_runs_double_as_written_and_not_with_only_new(spark, scratch, data_root):
    source = str(data_root / "odd")
    t = RawTables(spark, source)
    configs, questions = t("configurations"), t("configuration_questions")

    written = _history_copy(spark, source, f"{scratch}/w")
    base = spark.read.parquet(written.location).count()
    n1 = ace.load(spark, configs, questions, written, ace.DEFAULT_AT, only_new=False).count()
    n2 = ace.load(spark, configs, questions, written, ace.DEFAULT_AT, only_new=False).count()
    assert n1 == n2 > 0
    assert spark.read.parquet(written.location).count() == base + 2 * n1

    delta = _history_copy(spark, source, f"{scratch}/d")
    m1 = ace.load(spark, configs, questions, delta, ace.DEFAULT_AT).count()
    m2 = ace.load(spark, configs, questions, delta, ace.DEFAULT_AT).count()
    assert m1 > 0 and m2 == 0
    assert spark.read.parquet(delta.location).count() == base + m1


def test_repair_keeps_each_fingerprint_once(spark, scratch, data_root):
    source = str(data_root / "odd")
    target = _history_copy(spark, source, scratch)
    history = spark.read.parquet(target.location)
    n_distinct = history.select("ace_config_sha").distinct().count()
    assert history.count() > n_distinct
    # Taken before the repair replaces the files this lazy read points at.
    first = dict(history.groupBy("ace_config_sha").agg(F.min("insert_date")).collect())
    out = ace.repair_history(spark, history, target)
    assert out.count() == n_distinct
    repaired = spark.read.parquet(target.location)
    assert "n_copies" not in repaired.columns
    assert repaired.count() == repaired.select("ace_config_sha").distinct().count() == n_distinct
    assert {r[0]: r[1] for r in repaired.select("ace_config_sha", "insert_date").collect()} == first
