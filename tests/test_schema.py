import pytest

from tidemark.operators.schema import apply_mapping, resolve_choice, schema_report


def test_mapping_keeps_orders_and_converts(spark):
    df = spark.createDataFrame([("x", "7", "extra")], "a string, b string, c string")
    out = apply_mapping(df, [("b", "string", "b", "int"), ("a", "string", "a", "int")])
    assert out.columns == ["b", "a"]
    assert out.collect()[0] == (7, None)


def test_mapping_missing_column_is_an_error(spark):
    df = spark.createDataFrame([("x",)], "a string")
    with pytest.raises(ValueError):
        apply_mapping(df, [("nope", "string", "nope", "string")])


def test_resolve_choice_by_json_type(spark):
    rows = [('{"v": 1}',), ('{"v": "1"}',), ('{"v": null}',), ('{}',), ("not json",), (None,), ('[1]',),
            ('{"v": 1.5}',)]
    df = spark.createDataFrame(rows, "j string")
    out = resolve_choice(df, "j", ["int", "string"], path="$.v", name="v").select("v_int", "v_string").collect()
    assert [tuple(r) for r in out] == [(1, None), (None, "1"), (None, None), (None, None), (None, None),
                                       (None, None), (None, None), (None, None)]


def test_schema_report_statuses(spark):
    df = spark.createDataFrame([], "a string, b bigint, z date")
    report = {r[0]: r[3] for r in schema_report(df, [("a", "string"), ("b", "string"), ("c", "bigint")])}
    assert report == {"a": "ok", "b": "type_mismatch", "c": "missing", "z": "extra"}


def test_mapping_picks_the_declared_branch_of_a_mixed_column(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([('1',), ('"1"',), ('null',), ('true',)], "j string")
    df = df.select(F.parse_json("j").alias("v"))
    as_int = apply_mapping(df, [("v", "int", "v", "bigint")]).collect()
    as_text = apply_mapping(df, [("v", "string", "v", "string")]).collect()
    assert [r[0] for r in as_int] == [1, None, None, None]
    assert [r[0] for r in as_text] == [None, "1", None, None]


import json

from hypothesis import given, settings
from hypothesis import strategies as st

JSON_VALUE = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=6),
    st.sampled_from(["40213", "-1", "1.5", ""]), st.lists(st.integers(), max_size=2),
    st.dictionaries(st.text(max_size=3), st.integers(), max_size=2))
CUSTOM = st.one_of(
    st.none(), st.just("not json"), st.just("[1, 2]"), st.just("7"),
    st.dictionaries(st.sampled_from(["billing_ref", "source", "x"]), JSON_VALUE, max_size=3).map(json.dumps))


def expected_split(text):
    """Brute force with Python's own JSON parser."""
    try:
        doc = json.loads(text) if text is not None else None
    except ValueError:
        return None, None
    if not isinstance(doc, dict) or "billing_ref" not in doc:
        return None, None
    v = doc["billing_ref"]
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63:
        return v, None
    if isinstance(v, str):
        return None, v
    return None, None


@settings(max_examples=20, deadline=None)
@given(st.lists(CUSTOM, min_size=1, max_size=15))
def test_split_matches_python_json(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i bigint, custom_fields string")
    out = resolve_choice(df, "custom_fields", ["int", "string"], path="$.billing_ref", name="billing_ref")
    got = [(r["billing_ref_int"], r["billing_ref_string"]) for r in out.orderBy("i").collect()]
    assert got == [expected_split(t) for t in texts]
