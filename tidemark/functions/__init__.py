"""Column functions: content fingerprints, load instants and text checks."""

from tidemark.functions.fingerprint import SEP, concat_columns, fingerprint, sha256_hex
from tidemark.functions.loadtime import load_instant, with_load_time
from tidemark.functions.text import (
    hours_problem,
    is_iso_date,
    is_plain_decimal,
    normalize_label,
)

__all__ = [
    "SEP",
    "concat_columns",
    "fingerprint",
    "sha256_hex",
    "load_instant",
    "with_load_time",
    "hours_problem",
    "is_iso_date",
    "is_plain_decimal",
    "normalize_label",
]
