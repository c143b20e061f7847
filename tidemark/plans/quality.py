"""Checks on the raw sources before any load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import hours_problem
from tidemark.operators.schema import require_schema, schema_report
from tidemark.plans.declarations import (
    CONFIG_COLUMNS,
    MEMBER_COLUMNS,
    PROJECT_TIME_COLUMNS,
    QUESTION_COLUMNS,
    SCORECARD_COLUMNS,
    TIMESHEET_COLUMNS,
)
from tidemark.sources.tables import RawTables

# Raw source table -> the columns its load declares.
DECLARED_SOURCES = [
    ("project_time", PROJECT_TIME_COLUMNS),
    ("member_list", MEMBER_COLUMNS),
    ("project_scorecard", SCORECARD_COLUMNS),
    ("configurations", CONFIG_COLUMNS),
    ("configuration_questions", QUESTION_COLUMNS),
    ("timesheet_entries", TIMESHEET_COLUMNS),
]

SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("declared_type", T.StringType()),
    T.StructField("found_type", T.StringType()),
    T.StructField("status", T.StringType()),
])


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw source's columns against its declared list: ok, missing, extra or type_mismatch.

    Only schemas are read (file footers), never the data; the result has one row per declared
    or present column, so it is as small as the declarations.
    """
    tables = RawTables(spark, source_dir)
    rows = []
    for name, declared in DECLARED_SOURCES:
        rows += [(name, *r) for r in schema_report(tables(name), declared)]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def check_sources(spark: SparkSession, source_dir: str) -> None:
    """Fail if any raw source lacks a declared column or has it with another type."""
    tables = RawTables(spark, source_dir)
    for name, declared in DECLARED_SOURCES:
        require_schema(tables(name), declared, name)


def invalid_hours_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time rows whose hours text is not a plain non-negative decimal, with the reason."""
    tables = RawTables(spark, source_dir)
    frames = []
    for name, id_col in (("project_time", "report_row_id"), ("timesheet_entries", "time_entry_id")):
        df = tables(name)
        frames.append(df.select(F.lit(name).alias("source_table"), F.col(id_col).alias("row_id"), "hours",
                                hours_problem("hours").alias("reason")).where(F.col("reason").isNotNull()))
    return frames[0].unionByName(frames[1])
