"""Learned filters on small made-up texts: they separate clear cases and survive odd rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import personal_data as P
from tidemark.llm import quality, toxicity, url_filter

SCHEMA = "doc_id long, text string, score string, label string"


@pytest.fixture
def tables(spark):
    rng = random.Random(2)
    text = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "light", "the"]) for _ in range(40))
    docs, labels = [], []
    for i in range(240):
        bad, toxic = i % 3 == 0, i % 4 == 0
        body = text() + (" you utter grobnik" if toxic else "")
        docs.append((i, body.upper().replace(" ", "!! | ") if bad else body, None, "x"))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(900, None, None, None), (901, "", None, None), (902, "a " * 90_000, None, None), (1, docs[1][1], None, "x")]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_and_toxicity_separate_clear_cases(spark, tables):
    docs, labels = tables
    good = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert {i for i in good if i < 240} == {i for i in range(240) if i % 3}
    grades = toxicity.with_severity(docs, labels).collect()
    assert len(grades) == docs.count()
    assert {r.doc_id for r in grades if r.severity >= 0.5 and r.doc_id < 240} == {i for i in range(240) if i % 4 == 0}


def test_quality_weighs_every_pair_of_labelled_documents(spark):
    rng = np.random.default_rng(4)
    n = quality.measures(pa.array([""])).shape[1]
    good = rng.random(400) < 0.7
    x = rng.normal(size=(400, n)) + good[:, None] * np.linspace(-0.5, 0.5, n)
    labelled = spark.createDataFrame([(row.tolist(), bool(g)) for row, g in zip(x, good, strict=True)], "x array<double>, good boolean")
    model = quality.fit_ranking(labelled.repartition(3))
    z = np.clip((x - x.mean(axis=0)) / x.std(axis=0), -6, 6)
    pairs = (z[good][:, None] - z[~good]).reshape(-1, n)
    doubt = 1 / (1 + np.exp(pairs @ model.weights))
    assert np.abs(pairs.T @ doubt / len(pairs) - 1e-3 * model.weights).max() < 5e-4
    assert model.threshold == pytest.approx(np.quantile(z @ model.weights, 1 - good.mean()), abs=1e-3)


def test_without_labels_or_rows(spark, tables):
    docs, labels = tables
    assert quality.good_documents(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.with_severity(docs, labels.limit(0)).filter("severity > 0").count() == 0
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_strict_spans():
    text = "é a@b.co, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112 +1 (017) 555-7713"
    assert [(P.KINDS[k], text[s:e]) for s, k, e in P.strict_spans(text)] == [
        ("email", "a@b.co"), ("ip", "10.0.0.255"), ("phone", "+1 (017) 555-7713")]


def plain_spans(text):
    """The strict kinds by their whole patterns, one after another."""
    digits = lambda span: re.sub("[^0-9]", "", span)
    luhn = lambda n: sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(n))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m[0]))


def test_strict_spans_equal_their_patterns():
    # Random strings of the characters that matter to the patterns; they hold nobody's data.
    rng = random.Random(5)
    found = 0
    for alphabet in ("a1.@", "0123456789 -", "+12 ().-", "12.5", "é@a.-+1 "):
        for _ in range(8000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(40)))
            spans = P.strict_spans(text)
            found += len(spans)
            assert spans == plain_spans(text), text
    assert found > 1000


def test_candidates_inside_strict_spans():
    taken = [(0, 0, 30), (4, 1, 9), (40, 2, 60)]
    text = "x" * 10 + " abcdefg12345 " + " " * 17 + "abcdefg12345678901234567 and1234567890"
    left = [(s, e) for s, e, _, _ in P.candidates(text, taken)]
    assert left == [(m.start(), m.end()) for m in P.CANDIDATE.finditer(text)
                    if re.search("[0-9]", m[0]) and not any(s <= m.start() and m.end() <= e for s, _, e in taken)]


def test_odd_rows_and_columns(spark, tables):
    docs, labels = tables
    odd = spark.createDataFrame([(1, None, "k", "x"), (1, None, "k", "x"), (None, "", None, None)], SCHEMA)
    assert [list(r.spans) for r in P.personal_spans(odd).collect()] == [[], [], []]
    none = docs.limit(0)
    assert P.personal_spans(none).count() == 0
    assert toxicity.with_severity(none, labels).count() == 0
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, "http://b.org/"), (2, "http://b.org/")], "page_id long, url string")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert [r.verdict for r in url_filter.judge_urls(pages).collect()] == ["allow"] * 3
    # "score" is a text column of the table; the new one takes its place.
    assert dict(quality.with_quality(odd, labels.limit(0)).dtypes)["score"] == "double"
    assert toxicity.with_severity(odd.withColumnRenamed("label", "severity"), labels.limit(0)).count() == 3


def test_secrets_with_a_card_inside_or_without_digits(spark):
    # All secrets are made up for this test; the digits inside the first pass for a card.
    holding = "ab4111111111111111cdef00aa11bb22cc33dd44"
    assert [P.KINDS[k] for _, k, _ in P.strict_spans(holding)] == ["card"]
    rng = random.Random(3)
    texts = [f'the token = "{rng.getrandbits(160):040x}" and 9807915762804490 in' for _ in range(60)]
    texts += [f'token = "{holding}"', 'password = "correct-horse-battery"', 'They said "something" of l\'universe, password protected',
              "card 4111-1111-1111-1111 by some-body1@example.com", "Password: correct-horse-battery"]
    rows = P.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(P.KINDS[s.kind], texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in rows}
    assert found[60] == [("secret", holding), ("card", "4111111111111111")]
    assert found[61] == [("secret", "correct-horse-battery")]
    assert found[62] == []
    assert found[63] == [("card", "4111-1111-1111-1111"), ("email", "some-body1@example.com")]
    assert found[64] == [("secret", "correct-horse-battery")]


def test_urls(spark):
    urls = ["http://A.COM/x?q", "https://www.example.com/en/1", "http://m.example.com/en/2", "x.net/es/", None, "http://b.net/fr/3", "ftp://c.org"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got[0] == ("a.com", "/x", "com/", "allow")
    assert got[1][2:] == ("www.example.com/en/", "allow")
    assert got[2][2:] == ("example.com/en/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][2:] == ("net/fr/", "block")
    assert got[6][:3] == ("c.org", "", None)


def test_models_read_the_whole_url(spark):
    urls = ["http://a.com/x?aaaaaaaa", "http://a.net/es/x?zzzzzzzz", "http://c.org/x?aaaaaaaa", "http://c.org/x#zzzzzzzz"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r.page_id: (r.path, r.verdict) for r in rows if r.page_id > 1} == {2: ("/x", "allow"), 3: ("/x", "block")}
