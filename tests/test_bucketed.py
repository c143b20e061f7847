import contextlib
import io

from tidemark.plans import project_time
from tidemark.sources.targets import create_bucketed_table, read_target


def test_bucketed_history_is_not_shuffled(spark, data_root):
    source = str(data_root / "sf0.001")
    history = spark.read.parquet(f"{source}/project_time_history.parquet")
    target = create_bucketed_table(history, "tidemark_test_pt_history", "Project_time_Data_sha", 4)
    raw = spark.read.parquet(f"{source}/project_time.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = read_target(spark, target, ["Project_time_Data_sha"])
        delta = project_time.new_project_time_rows(raw, stored, project_time.DEFAULT_AT)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            delta.explain()
        plan = out.getvalue()
        assert "Bucketed: true" in plan
        # One exchange: the source side. The stored side is read already partitioned.
        assert plan.count("Exchange hashpartitioning") == 1
        # Count the lazy delta before the load: afterwards it would see its own appended rows.
        expected = delta.count()
        first = project_time.load(spark, raw, target, project_time.DEFAULT_AT).count()
        assert first == expected > 0
        assert project_time.load(spark, raw, target, project_time.DEFAULT_AT).count() == 0
        assert spark.table("tidemark_test_pt_history").count() == history.count() + first
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS tidemark_test_pt_history")
