"""Personal data in texts: strict patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern and check digit.
Other strings with digits are candidates for secrets and identifiers. Three kinds of labelers vote on
them: their shape, a gazetteer of words before them, and the characters around them. Expectation-
maximisation estimates how reliable each labeler is from how often they agree over all candidates, and
a classifier of the span's own features, fitted to the resulting probabilities, takes the decision.

Strings without digits are secrets if most labelers vote for them. They take no part in the fits: by its own
features a password is a word like others, and the many quoted words would outweigh the strings with digits.

Both fits see only counts per combination of votes and features, of which there are a few hundred.
Null texts are empty ones. Positions are in characters, with an exclusive end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATE = re.compile(r"[A-Za-z0-9_-]{8,}+")
# Words that announce a secret or an identifier.
GAZETTEER = re.compile(r"(?:token|secret|password|passwd|api[_ ]?key|key|passport|account|licen[cs]e no|ssn|iban|id)\W{0,4}$", re.I)
# "id" at the end of a longer word, such as "said" or "valid", announces no string without digits.
ENDS_IN_ID = re.compile(r"[a-z]id\W{0,4}$", re.I)
DIGIT = re.compile(r"[0-9]")
# The features of all strings without digits.
NO_DIGITS = "no digits"
OPENING = ("=", ":", '"', "'")
HEXADECIMAL = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (by its place in ``KINDS``) and end of e-mail and IP addresses, cards and phone numbers."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            spans.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str, str]]:
    """Other strings with digits, and those without that most labelers vote for: start, end, the labelers'
    votes and the span's features.

    A vote is ``+`` (personal), ``-`` (not) or ``0`` (no opinion). Only strings wholly inside a strict span are
    left out: a long key can hold digits that pass for a card.
    """
    at = reach = 0  # the strict spans that start by now, and how far they reach
    for m in CANDIDATE.finditer(text):
        span, start, end = m[0], m.start(), m.end()
        while at < len(taken) and taken[at][0] <= start:
            reach = max(reach, taken[at][2])
            at += 1
        has_digits = DIGIT.search(span) is not None
        is_hex = HEXADECIMAL.fullmatch(span) is not None
        before = text[max(0, start - 24):start]
        assigned = before[-1:] in OPENING or before.rstrip()[-1:] in ("=", ":")
        if not (has_digits or is_hex or assigned) or end <= reach:
            continue
        n_digits = sum(c in "0123456789" for c in span)
        shape = "+" if is_hex and len(span) >= 16 and n_digits < len(span) else "-" if n_digits < 3 else "0"
        listed = "+" if GAZETTEER.search(before) else "-"
        around = "+" if before[-1:] in OPENING else "-" if before[-1:].isspace() else "0"
        if not has_digits:
            around = "+" if assigned else around
            if (shape + listed + around).count("+") > 1 and not ENDS_IN_ID.search(before):
                yield start, end, shape + listed + around, NO_DIGITS
            continue
        yield start, end, shape + listed + around, f"{min(len(span) // 8, 5)}{4 * n_digits // len(span)}{int(is_hex)}{int(text[end:end + 1] in (chr(34), chr(39)) and end < len(text))}"


FOUND = "array<struct<start: int, end: int, votes: string, features: string>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    found = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("votes", pa.string()), ("features", pa.string())])
    for batch in batches:
        strict, others = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            own = strict_spans(text) if "@" in text or DIGIT.search(text) else []
            strict.append([{"start": s, "kind": k, "end": e} for s, k, e in own])
            others.append([dict(zip(("start", "end", "votes", "features"), c, strict=True)) for c in candidates(text, own)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strict, pa.list_(span)), pa.array(others, pa.list_(found))],
                                         ["id", "strict", "others"])


def vote_probabilities(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each combination of votes marks personal data: a mixture of two classes in which the
    labelers vote independently, fitted by expectation-maximisation from a majority vote."""
    is_vote = np.array([[[v == kind for kind in "+-0"] for v in row] for row in votes], dtype=float)
    balance = (is_vote[:, :, 0] - is_vote[:, :, 1]).sum(axis=1)
    p = np.where(balance > 0, 0.9, 0.1)
    for _ in range(rounds):
        weight = np.stack([counts * p, counts * (1 - p)])
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        rate = (np.einsum("cn,nlk->clk", weight, is_vote) + 0.5) / (weight.sum(axis=1)[:, None, None] + 1.5)
        likelihood = np.log(share)[:, None] + np.einsum("nlk,clk->cn", is_vote, np.log(rate))
        p = 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -500, 500)))
    return p


def fit_classifier(features: list[str], p: np.ndarray, counts: np.ndarray, rounds: int = 300) -> set[str]:
    """The feature combinations that a logistic regression on their parts takes for personal data."""
    parts = sorted({(i, c) for row in features for i, c in enumerate(row)})
    x = np.array([[row[i] == c for i, c in parts] for row in features], dtype=float)
    weights, share = np.zeros(len(parts)), counts / counts.sum()
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += 2.0 * (x.T @ (share * (p - guess)) - 1e-4 * weights)
    return {row for row, strength in zip(features, x @ weights, strict=True) if strength > 0}


def personal_spans(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, and ``spans`` as an array of start, kind and end, in order.
    Kinds count from 0 in the order of ``KINDS``. Repeated rows are judged alike; an empty table gives no rows."""
    span = "array<struct<start: int, kind: int, end: int>>"
    schema = T.StructType([T.StructField("id", docs.schema[id].dataType),
                           *T._parse_datatype_string(f"strict {span}, others {FOUND}").fields])
    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(_find, schema).checkpoint()
    combined = (found.select(F.explode("others").alias("o")).filter(F.col("o.features") != NO_DIGITS)
                .groupBy("o.votes", "o.features").count().toPandas())
    accepted = [NO_DIGITS]
    if len(combined):
        counts = combined["count"].to_numpy(dtype=float)
        p = vote_probabilities(combined["votes"].tolist(), counts)
        accepted += sorted(fit_classifier(combined["features"].tolist(), p, counts))
    more = F.filter("others", lambda o: o.features.isin(accepted))
    more = F.transform(more, lambda o: F.struct(o.start.alias("start"), F.lit(KINDS.index("secret")).alias("kind"), o.end.alias("end")))
    return found.select(F.col("id").alias(id), F.array_sort(F.concat("strict", more)).alias("spans"))


def span_summary(found: DataFrame, id: str = "doc_id") -> DataFrame:
    """Counts of the strict kinds, a digest of their spans, and all spans as ``kind:start:end``."""
    kinds = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s.kind == k)).cast("long")
    strict = F.filter("spans", lambda s: s.kind < KINDS.index("secret"))
    return found.select(id, *(of_kind(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])),
                        F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document."""
    return span_summary(personal_spans(spark.read.parquet(f"{sf_dir}/documents.parquet")))
