"""Fields of JSON objects as table columns, with names and types found in the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of values, and the column type that holds each in a table. Objects and arrays stay JSON text.
COLUMN_TYPES = {"string": "string", "boolean": "boolean", "int": "bigint", "double": "double", "array": "string", "struct": "string"}


def json_object(text: str | Column) -> Column:
    """The fields of JSON object text as a map of variants; NULL for NULL and any other text."""
    text = F.col(text) if isinstance(text, str) else text
    # Inside an array, text after the object is an error or a second element.
    found = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(found, "$[1]", "variant").isNull()
    return F.when(alone & text.rlike(r"^\s*\{"), F.try_variant_get(found, "$[0]", "map<string,variant>"))


def value_kind(value: Column) -> Column:
    """The kind of a JSON value (a key of ``COLUMN_TYPES``); NULL for JSON null. Whole numbers within 64
    bits are ``int``, all others ``double``."""
    tag = F.schema_of_variant(value)
    return (F.when(tag == "STRING", "string").when(tag == "BOOLEAN", "boolean")
            .when(tag.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "int").when(tag.startswith("ARRAY"), "array")
            .when(tag.startswith("OBJECT"), "struct").when(tag.startswith("DECIMAL") | tag.isin("DOUBLE", "FLOAT"), "double"))


def field_values(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """One row per row of ``df`` and field of its JSON object with a value: the columns ``keep``, ``field``,
    ``kind`` and ``value`` as text (a string's characters, other values as JSON)."""
    rows = df.select(*keep, F.explode(json_object(column)).alias("field", "_value"))
    rows = rows.select(*keep, "field", value_kind(F.col("_value")).alias("kind"), "_value").filter("kind is not null")
    text = F.when(F.col("kind") == "string", F.try_variant_get("_value", "$", "string")).otherwise(F.to_json("_value"))
    return rows.select(*keep, "field", "kind", text.alias("value"))


def field_columns(values: DataFrame) -> list[tuple[str, str, str]]:
    """(field, kind, column name) for every kind that each field takes. A field of one kind is a column of
    its own name, a field of several has one column per kind, named ``<field>_<kind>``.

    Only the distinct pairs reach the driver, where a table's columns have to be named in any case.
    """
    found = sorted(tuple(r) for r in values.select("field", "kind").distinct().collect())
    fields = [f for f, _ in found]
    return [(f, k, f if fields.count(f) == 1 else f"{f}_{k}") for f, k in found]


def with_field_columns(df: DataFrame, column: str, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``df`` with its JSON objects in ``column`` replaced by one typed column per entry of ``columns`` (see
    :func:`field_columns`). A projection: rows are neither shuffled nor grouped.

    A name that the table has already, in any case, gets a number behind it, as tables tell names apart
    without regard to case.
    """
    kept = [c for c in df.columns if c != column]
    taken, added = {c.lower() for c in kept}, []
    for field, kind, name in columns:
        free, n = name, 2
        while free.lower() in taken:
            free, n = f"{name}_{n}", n + 1
        taken.add(free.lower())
        value = F.try_element_at("_fields", F.lit(field))
        typed = F.to_json(value) if kind in ("array", "struct") else F.try_variant_get(value, "$", COLUMN_TYPES[kind])
        added.append(F.when(value_kind(value) == kind, typed).alias(free))
    return df.withColumn("_fields", json_object(column)).select(*(F.col(f"`{c}`") for c in kept), *added)
