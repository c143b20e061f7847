"""Configurations and their questions: the ACE flattening load and audits of the join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import fingerprint
from tidemark.functions.loadtime import with_load_time
from tidemark.functions.text import normalize_label
from tidemark.operators.changes import append_new_rows, new_rows
from tidemark.operators.history import first_version
from tidemark.operators.relate import attach_children, childless_parents, unmatched_children
from tidemark.operators.schema import require_schema
from tidemark.plans.declarations import (
    ACE_COLUMNS,
    ACE_SHA,
    ACE_TYPES,
    CONFIG_COLUMNS,
    CONFIG_KEYS,
    QUESTION_COLUMNS,
    names,
)
from tidemark.sources.tables import RawTables
from tidemark.sources.targets import Target, append_table, read_target, stage

COLUMNS = names(ACE_COLUMNS)
DEFAULT_AT = "2024-01-01T00:00:00+00:00"

def flatten(configs: DataFrame, questions: DataFrame, types: Sequence[str] | None = ACE_TYPES,
            keep: Sequence[str] = ()) -> DataFrame:
    """Configurations (of ``types``, exact match; all when None) left-joined to their questions on
    equal id and type, as the 9 flattened columns plus any question columns in ``keep``.

    The type filter is written on the parent only; Catalyst copies it to the question scan.
    """
    parent = configs if types is None else configs.where(F.col("config_type").isin(list(types)))
    parent = parent.select("config_id", F.col("dash_config_name").alias("config_name"), "site_id", "site_name",
                           "status", "additional_data", "config_type")
    child = questions.select("config_id", "config_type", "question", "answer", *keep)
    joined = attach_children(parent, child, CONFIG_KEYS)
    return joined.select(*COLUMNS, *keep)


def new_ace_rows(configs: DataFrame, questions: DataFrame, stored: DataFrame, at=None) -> DataFrame:
    """Flattened ACE rows whose fingerprint is not in ``stored``, hash first, stamped ``at``."""
    return new_rows(flatten(configs, questions), stored, ACE_SHA, at)


def load(spark: SparkSession, configs: DataFrame, questions: DataFrame, target: Target, at=None,
         only_new: bool = True) -> DataFrame:
    """Flatten ACE configurations and append them to ``target``; return the appended rows.

    With ``only_new`` (the default) only rows whose fingerprint the target lacks are appended,
    hash first. ``only_new=False`` appends every joined row, hash after the business columns,
    whatever the target holds, so each run adds the full result again.
    """
    require_schema(configs, CONFIG_COLUMNS, "configurations")
    require_schema(questions, QUESTION_COLUMNS, "configuration_questions")
    rows = flatten(configs, questions)
    if only_new:
        return append_new_rows(spark, rows, target, ACE_SHA, at)
    # The target must already be a history target (hold the fingerprint column), even though
    # this mode does not compare against it.
    read_target(spark, target, [ACE_SHA])
    staged = stage(as_written_rows(rows, at), "ace")
    append_table(staged, target)
    return staged


def as_written_rows(rows: DataFrame, at=None) -> DataFrame:
    """Every flattened row with its fingerprint after the business columns, stamped ``at``."""
    return with_load_time(rows.withColumn(ACE_SHA, fingerprint(rows, COLUMNS)), "insert_date", at)


def attach_questions_all_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every configuration, of any type, with its questions: one row per question (or one with
    NULL question columns), plus the question's answer_id."""
    tables = RawTables(spark, source_dir)
    return flatten(tables("configurations"), tables("configuration_questions"), types=None, keep=["answer_id"])


def orphan_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions no configuration picks up, with ``no_config`` or ``type_mismatch``."""
    tables = RawTables(spark, source_dir)
    questions = tables("configuration_questions").select("answer_id", "config_id", "config_type")
    out = unmatched_children(questions, tables("configurations").select(*CONFIG_KEYS), CONFIG_KEYS, "config_id")
    return out.select("answer_id", "config_id", "config_type", "reason")


def configs_without_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Configurations that get no question, and how many questions carry their id under another
    (or a NULL) type."""
    tables = RawTables(spark, source_dir)
    out = childless_parents(tables("configurations").select(*CONFIG_KEYS),
                            tables("configuration_questions").select(*CONFIG_KEYS), CONFIG_KEYS, "config_id")
    return out.select("config_id", "config_type", "n_other_type")


def config_type_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct type spelling in either table with its normalized form, row counts per
    table and whether the ACE load uses it (only the exact value)."""
    tables = RawTables(spark, source_dir)
    configs = tables("configurations").groupBy(F.col("config_type").alias("raw_type")).agg(
        F.count(F.lit(1)).alias("n_configs"))
    questions = tables("configuration_questions").groupBy(F.col("config_type").alias("raw_type")).agg(
        F.count(F.lit(1)).alias("n_questions"))
    both = configs.join(questions, configs["raw_type"].eqNullSafe(questions["raw_type"]), "full")
    raw = F.coalesce(configs["raw_type"], questions["raw_type"])
    return both.select(
        raw.alias("raw_type"),
        normalize_label(raw).alias("normalized_type"),
        F.coalesce(F.col("n_configs"), F.lit(0)).cast("bigint").alias("n_configs"),
        F.coalesce(F.col("n_questions"), F.lit(0)).cast("bigint").alias("n_questions"),
        F.coalesce(raw.isin(list(ACE_TYPES)), F.lit(False)).alias("used_by_ace_load"))


def repair_history(spark: SparkSession, history: DataFrame, target: Target) -> DataFrame:
    """Replace ``target`` with the deduplicated ACE history; returns the rows written.

    The deduplicated rows are staged before the target is touched, so ``history`` may be a read
    of ``target`` itself, and if the replace fails part way the staged rows (the returned frame)
    can be written again with :func:`~tidemark.sources.targets.replace_table`.
    """
    from tidemark.sources.targets import replace_table

    first = first_version(history.select(ACE_SHA, *COLUMNS, "insert_date"), [ACE_SHA], ["insert_date"])
    staged = stage(first.select(ACE_SHA, *COLUMNS, "insert_date", F.col("_n").cast("bigint").alias("n_copies")),
                   "ace_repair")
    replace_table(staged.drop("n_copies"), target)
    return staged
