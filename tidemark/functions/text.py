"""Text checks used by the data-quality reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain non-negative decimal: ASCII digits, optionally a point and more digits. The patterns
# end in \z (end of input), not $, which would also match before a trailing line break.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# An ISO calendar date written exactly as yyyy-MM-dd.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: str | Column) -> Column:
    """True when the text is ASCII digits, optionally a point and more digits, nothing else."""
    return _col(c).rlike(PLAIN_DECIMAL)


def hours_problem(c: str | Column) -> Column:
    """Why an hours text is not a plain non-negative decimal, or NULL when it is one.

    Reasons, first that applies: ``null``, ``blank`` (empty or only white space), ``padded``
    (valid once surrounding white space is removed), ``negative`` (a minus sign before a valid
    value), ``not_a_number``.
    """
    v = _col(c)
    stripped = F.regexp_replace(v, r"^\s+|\s+\z", "")
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(is_plain_decimal(v), F.lit(None).cast("string"))
        .when(v.rlike(r"^\s*\z"), F.lit("blank"))
        .when(stripped.rlike(PLAIN_DECIMAL), F.lit("padded"))
        .when(v.rlike(r"^-[0-9]+(\.[0-9]+)?\z"), F.lit("negative"))
        .otherwise(F.lit("not_a_number"))
    )


def is_iso_date(c: str | Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and names a real calendar date."""
    v = _col(c)
    parsed = F.try_to_date(v, "yyyy-MM-dd")
    return v.rlike(ISO_DATE_SHAPE) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == v)


def normalize_label(c: str | Column) -> Column:
    """Surrounding white space removed and upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""))
