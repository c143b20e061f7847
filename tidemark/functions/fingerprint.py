"""Content fingerprints of rows.

A fingerprint is the SHA-256, as 64 lowercase hex characters, of the UTF-8 text that joins a row's
non-NULL values with ``||`` in column order. Integers print in decimal, dates as ``yyyy-MM-dd``,
empty strings are kept and a NULL is skipped together with its separator. The fingerprint is a
stored format: history targets hold it, so the formula must stay bit for bit the same.

Known ambiguity, kept on purpose: ('a', NULL, 'b'), ('a', 'b', NULL) and ('a||b', NULL, NULL)
share a fingerprint, so a value moving into a neighbouring NULL column is not seen as a change.

Everything here is a built-in Spark expression, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The two-character separator placed between values.
SEP = "||"

_HASHABLE = (
    T.StringType,
    T.CharType,
    T.VarcharType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.DateType,
    T.DecimalType,
    T.BooleanType,
    T.TimestampType,
    T.TimestampNTZType,
)


def concat_columns(*cols: str | Column, sep: str = SEP) -> Column:
    """Join values as text in the given order, skipping NULLs with their separator."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])


def sha256_hex(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, as lowercase hex."""
    return F.sha2(text, 256)


def check_hashable(df: DataFrame, cols: Sequence[str]) -> None:
    """Fail early, with the column name, if a column has a type the formula cannot render.

    Floating-point values print differently between engines (``1.0E7``), and structs, arrays and
    maps have no agreed text form, so none of them may feed a stored fingerprint.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in cols:
        if c not in types:
            raise ValueError(f"fingerprint column {c!r} is not in the frame")
        if not isinstance(types[c], _HASHABLE):
            raise TypeError(
                f"fingerprint column {c!r} has type {types[c].simpleString()}, which has no "
                "stable text form; cast it to string or decimal first"
            )


def fingerprint(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """The fingerprint expression over ``cols`` (all columns of ``df`` when omitted)."""
    names = list(df.columns if cols is None else cols)
    check_hashable(df, names)
    return sha256_hex(concat_columns(*names))
