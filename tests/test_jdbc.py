"""Incremental append and full replace against a JDBC table (embedded, in-memory Derby: it runs
inside the JVM and opens no port)."""

import datetime as dt

from pyspark.sql import types as T

from tidemark.operators.changes import append_new_rows, new_rows
from tidemark.sources.targets import Target, read_target, replace_table

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType())])
AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def derby(table: str) -> Target:
    return Target(table, "jdbc", {
        "url": "jdbc:derby:memory:tidemark_test;create=true",
        "driver": "org.apache.derby.jdbc.EmbeddedDriver",
        # Derby stores Spark strings as CLOB, which cannot be compared in a pushed-down filter.
        "pushDownPredicate": "false",
    })


def test_jdbc_round_trip(spark):
    target = derby("HISTORY_T")
    src = spark.createDataFrame([("x", 1), ("y", None), ("x", 1)], SCHEMA)
    empty = new_rows(src, spark.createDataFrame([], "sha string"), "sha", AT).limit(0)
    replace_table(empty, target)
    assert read_target(spark, target).count() == 0
    assert append_new_rows(spark, src, target, "sha", AT).count() == 3
    assert append_new_rows(spark, src, target, "sha", AT).count() == 0
    more = spark.createDataFrame([("z", 2)], SCHEMA)
    assert append_new_rows(spark, more, target, "sha", AT).count() == 1
    assert read_target(spark, target).count() == 4
    replace_table(empty, target)
    assert read_target(spark, target).count() == 0


def test_jdbc_target_options():
    import pytest

    t = Target.jdbc("jdbc:derby:memory:x", "H", partition_column="id", lower_bound=0, upper_bound=100,
                    num_partitions=4, batch_size=500)
    assert t.format == "jdbc" and t.location == "H"
    assert t.options["partitionColumn"] == "id" and t.options["numPartitions"] == "4"
    assert t.options["batchsize"] == "500"
    with pytest.raises(ValueError):
        Target.jdbc("jdbc:derby:memory:x", "H", partition_column="id")


def test_sized_conf():
    from tidemark.session import sized_conf

    small = sized_conf(10 * 1024 * 1024, cores=8)
    big = sized_conf(100 * 1024 ** 4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    mid = sized_conf(1024 ** 4, cores=800)
    assert mid["spark.sql.shuffle.partitions"] == "4096"


def test_read_helpers_and_source_gate(spark, data_root, scratch):
    import pytest

    from tidemark.plans.quality import check_sources
    from tidemark.sources.tables import read_jdbc, read_table

    src = str(data_root / "sf0.001")
    check_sources(spark, src)
    assert read_table(spark, f"{src}/nation.parquet", "parquet").count() == 25
    target = derby("READ_T")
    replace_table(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], SCHEMA), target)
    df = read_jdbc(spark, target.options["url"], "READ_T", driver=target.options["driver"],
                   partitionColumn="n", lowerBound="1", upperBound="3", numPartitions="2")
    assert df.rdd.getNumPartitions() == 2 and df.count() == 3
    spark.createDataFrame([(1,)], "hours bigint").write.parquet(f"{scratch}/bad/project_time.parquet")
    with pytest.raises(ValueError):
        check_sources(spark, f"{scratch}/bad")


def test_missing_and_unreachable_targets(spark, scratch):
    import pytest

    from tidemark.sources.targets import TargetUnavailable, target_exists

    schema = T.StructType([T.StructField("sha", T.StringType())])
    missing = Target(f"{scratch}/never_written")
    assert read_target(spark, missing, missing_schema=schema).count() == 0
    assert target_exists(spark, missing) is False
    with pytest.raises(TargetUnavailable):
        read_target(spark, missing)
    # A database that does not exist (made up for the test): never read as empty.
    unreachable = Target("H", "jdbc", {"url": "jdbc:derby:memory:no_such_db", "driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    with pytest.raises(TargetUnavailable):
        read_target(spark, unreachable, missing_schema=schema)
    with pytest.raises(TargetUnavailable):
        target_exists(spark, unreachable)


def test_target_repr_hides_options():
    # The password is made up for the test.
    t = Target.jdbc("jdbc:derby:memory:x", "H", user="u", password="not-a-real-secret")
    assert "not-a-real-secret" not in repr(t) and "not-a-real-secret" not in str(t)
