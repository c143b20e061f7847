import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tidemark.functions.fingerprint import fingerprint
from tidemark.plans.declarations import ACE_COLUMNS, MEMBER_COLUMNS, PROJECT_TIME_COLUMNS, SCORECARD_COLUMNS

THREE = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])


def digest(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(fingerprint(df)).collect()]


def test_golden_values(spark):
    rows = [("a", None, "b"), ("a", "b", None), ("a||b", None, None), ("a", "", "b"), ("A", None, "b"),
            (None, None, None)]
    got = digest(spark, rows, THREE)
    shared = "23360994fdaa608ee91c88e2901c2e83d5322dc145fafebe06e4d9036d5d1e28"
    assert got[:3] == [shared, shared, shared]
    assert got[3] == "2e2189482845b72f6555e14b0470d2641600d9a0000fa41657905b3046b6d553"
    assert got[4] == "a5a49253800161a308d65bb4a4a9628bbfbb1ca0fbc251d9bc53ddc9a1829185"
    assert got[5] == hashlib.sha256(b"").hexdigest()


def test_int_and_date_rendering(spark):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("d", T.DateType()),
                           T.StructField("s", T.StringType())])
    got = digest(spark, [(7, dt.date(2023, 1, 5), "1.50")], schema)
    assert got == ["23e6dc35656d83269c7cb12c813e15901ac6e87859533e61e210baa111b4a023"]


def _order_row(columns):
    values, fields = [], []
    for i, (name, kind) in enumerate(columns, start=1):
        if kind == "string":
            values.append(name)
            fields.append(T.StructField(name, T.StringType()))
        elif kind == "date":
            values.append(dt.date(2023, 1, 5))
            fields.append(T.StructField(name, T.DateType()))
        else:
            values.append(i)
            fields.append(T.StructField(name, T.LongType()))
    return [tuple(values)], T.StructType(fields)


def test_column_order_is_pinned(spark):
    expected = {
        "pt": ("e1a6a8dc7a546f8d9e7d98dca63bc1df257a8e0965cbb7fc003df82ea8805509", PROJECT_TIME_COLUMNS),
        "mb": ("0ffd6569d8a8e810226b607ef243c3b3d841f05637db91bcc9f4a7201f2b345c", MEMBER_COLUMNS),
        "sc": ("857adfd8a1c2583aae0b2dd47e3c46f801251c3da4dd72fc43a9accc7ddde29f", SCORECARD_COLUMNS),
        "ace": ("135c5621d75c57555e7e53cc2f069634195c528820911b0cbfa0b70c092dcd55", ACE_COLUMNS),
    }
    for want, cols in expected.values():
        rows, schema = _order_row(cols)
        assert digest(spark, rows, schema) == [want]


def test_rejects_types_without_stable_text(spark):
    import pytest

    df = spark.createDataFrame([(1.5,)], "x double")
    with pytest.raises(TypeError):
        fingerprint(df)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=8)), st.one_of(st.none(), st.text(max_size=8)),
                          st.one_of(st.none(), st.text(max_size=8))), min_size=1, max_size=6))
def test_matches_hashlib(spark, rows):
    got = digest(spark, rows, THREE)
    want = [hashlib.sha256("||".join(v for v in r if v is not None).encode("utf-8")).hexdigest() for r in rows]
    assert got == want
