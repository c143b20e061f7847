"""Mapping raw frames onto declared schemas, splitting mixed-type fields, checking schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared type names -> the Spark type name each stands for.
_TYPE_ALIASES = {
    "int": "int",
    "integer": "int",
    "bigint": "bigint",
    "long": "bigint",
    "string": "string",
    "date": "date",
    "timestamp": "timestamp",
    "boolean": "boolean",
    "double": "double",
}
# Spark type name -> type object.
_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def _spark_type(name: str) -> str:
    return _TYPE_ALIASES.get(name.lower(), name.lower())


def spark_type(name: str) -> T.DataType:
    """The Spark type a declared type name stands for."""
    key = _spark_type(name)
    if key not in _TYPES:
        raise ValueError(f"unsupported declared type {name!r}")
    return _TYPES[key]


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Keep the listed columns in list order, renamed and typed; drop every other column.

    Each entry is (source name, source type, target name, target type). A column already of the
    target type is copied unchanged; otherwise the value is converted with ``try_cast``, so a
    value that cannot be read as the target type becomes NULL instead of failing the job. For a
    VARIANT column (a field holding several types), the source type picks the branch: only
    values of that type are kept, the others become NULL. A listed column missing from ``df``
    is an error.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [src for src, _, _, _ in mappings if src not in present]
    if missing:
        raise ValueError(f"declared columns missing from the source: {missing}")
    cols = []
    for src, src_type, dst, dst_type in mappings:
        want = spark_type(dst_type)
        c = F.col(src)
        if isinstance(present[src], T.VariantType):
            c = variant_branch(c, src_type).try_cast(want)
        elif present[src] != want:
            c = c.try_cast(want)
        cols.append(c.alias(dst))
    return df.select(*cols)


# Variant type tags that belong to each declared type name.
_VARIANT_TAGS = {
    "bigint": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "int": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
    "date": ("DATE",),
    "timestamp": ("TIMESTAMP",),
}


def variant_branch(v, declared: str):
    """The value of a VARIANT when its type tag matches ``declared``, else NULL."""
    kind = _spark_type(declared)
    if kind == "double":
        tag = F.schema_of_variant(v)
        return F.when(tag.startswith("DECIMAL") | tag.isin("DOUBLE", "FLOAT", *_VARIANT_TAGS["bigint"]),
                      F.try_variant_get(v, "$", "double"))
    if kind not in _VARIANT_TAGS:
        raise ValueError(f"unsupported type {declared!r} for a mixed-type column")
    return F.when(F.schema_of_variant(v).isin(*_VARIANT_TAGS[kind]), F.try_variant_get(v, "$", kind))


def resolve_choice(df: DataFrame, column: str, choices: Sequence[str], path: str = "$",
                   name: str | None = None) -> DataFrame:
    """Split a field of mixed JSON type into one ``<name>_<type>`` column per wanted type.

    ``column`` holds JSON text or a VARIANT; ``path`` selects the field inside it. Each output
    column holds the value only when the field has exactly that JSON type (an integer for
    ``int``/``bigint``, a string for ``string``, ``true``/``false`` for ``boolean``, any number for
    ``double``), else NULL: a numeric string such as ``"40213"`` stays a string. Text that is not
    valid JSON, a missing field and JSON null give NULL everywhere. Other columns are untouched.
    """
    name = name or column
    field_type = dict((f.name, f.dataType) for f in df.schema.fields)[column]
    if isinstance(field_type, T.VariantType):
        item = F.try_variant_get(F.col(column), path, "variant")
    else:
        # Inside an array, text after the value is an error or a second element.
        v = F.try_parse_json(F.concat(F.lit("["), F.col(column), F.lit("]")))
        alone = F.try_variant_get(v, "$[1]", "variant").isNull()
        item = F.when(alone, F.try_variant_get(v, "$[0]" + path[1:], "variant"))
    tag = F.schema_of_variant(item)
    out = df
    for choice in choices:
        kind = choice.lower()
        if kind in ("int", "bigint", "long", "integer"):
            test, want = tag.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "bigint"
        elif kind == "string":
            test, want = tag == F.lit("STRING"), "string"
        elif kind == "boolean":
            test, want = tag == F.lit("BOOLEAN"), "boolean"
        elif kind == "double":
            test, want = tag.startswith("DECIMAL") | tag.isin("DOUBLE", "FLOAT", "BIGINT", "INT"), "double"
        else:
            raise ValueError(f"unsupported choice type {choice!r}")
        value = F.when(test, F.try_variant_get(item, "$", want))
        out = out.withColumn(f"{name}_{kind}", value)
    return out


def schema_report(df: DataFrame, declared: Sequence[tuple[str, str]]) -> list[tuple[str, str | None, str | None, str]]:
    """(column, declared type, found type, status) for each declared or present column.

    Status is ``ok``, ``missing``, ``extra`` or ``type_mismatch``; names compare exactly. This
    reads only the schema, never the data.
    """
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    declared_names = set()
    for col_name, want in declared:
        declared_names.add(col_name)
        want = _spark_type(want)
        have = found.get(col_name)
        status = "missing" if have is None else ("ok" if have == want else "type_mismatch")
        rows.append((col_name, want, have, status))
    for col_name, have in found.items():
        if col_name not in declared_names:
            rows.append((col_name, None, have, "extra"))
    return rows


def require_schema(df: DataFrame, declared: Sequence[tuple[str, str]], table: str = "source") -> DataFrame:
    """Return ``df`` unchanged, or fail if a declared column is missing or has another type."""
    bad = [(c, w, h, s) for c, w, h, s in schema_report(df, declared) if s in ("missing", "type_mismatch")]
    if bad:
        detail = ", ".join(f"{c} ({s}: declared {w}, found {h})" for c, w, h, s in bad)
        raise ValueError(f"{table} does not match its declared columns: {detail}")
    return df
