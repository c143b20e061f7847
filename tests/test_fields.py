"""Fields of JSON objects as columns, found in the data. The objects are made up for the tests."""

import datetime as dt
import json

from tidemark.operators.fields import field_columns, field_values, with_field_columns
from tidemark.plans import timesheets
from tidemark.sources.targets import Target

TEXTS = [
    '{"ref": 40213, "who": "Ann", "a.b": true}', '{"ref": "40213", "who": null}', '{"Ref": 1.0, "n": 1e3, "big": 123456789012345678901}',
    '{"list": [1, "x"], "o": {"k": 1}, "it\'s": "q"}', '{"list": [], "n": -7}', "{}", "", None, "not json", "[1]", '"text"', '{"ref": 1} x',
    '{"ref": 1},{"ref": 2}', ' {"time_entry_id": "t"} ', '{"ref": false, "": 3}',
]


def expected():
    kinds = {bool: "boolean", str: "string", int: "int", float: "double", list: "array", dict: "struct"}
    rows = []
    for i, text in enumerate(TEXTS):
        try:
            found = json.loads(text or "")
        except ValueError:
            continue
        for field, value in found.items() if isinstance(found, dict) else ():
            if value is not None:
                kind = "double" if isinstance(value, int) and abs(value) > 2**63 else kinds[type(value)]
                rows.append((i, field, kind, value))
    return rows


def test_fields_and_kinds(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id long, extra string")
    values = field_values(df, "extra", ["id"])
    found = [(r.id, r.field, r.kind, r.value if r.kind == "string" else json.loads(r.value)) for r in values.collect()]
    assert sorted(found, key=str) == sorted(expected(), key=str)
    columns = {c: (f, k) for f, k, c in field_columns(values)}
    assert columns["ref_int"] == ("ref", "int") and columns["ref_string"] == ("ref", "string") and columns["Ref"] == ("Ref", "double")
    assert "ref" not in columns and "who" in columns


def test_wide_table_holds_every_value(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    entries = spark.createDataFrame([(i, at, t) for i, t in enumerate(TEXTS)] * 2, "time_entry_id long, loaded_at timestamp, custom_fields string")
    values = timesheets.custom_fields(entries, Target(f"{scratch}/wide"))
    assert values.columns == ["time_entry_id", "loaded_at", "column_name", "value"]
    assert values.count() == 2 * len(expected())
    wide = spark.read.parquet(f"{scratch}/wide")
    assert wide.count() == 2 * len(TEXTS)
    assert sum(v is not None for r in wide.drop("time_entry_id", "loaded_at").collect() for v in r) == 2 * len(expected())
    types = dict(wide.dtypes)
    assert (types["ref_int"], types["ref_string"], types["ref_boolean"], types["a.b"]) == ("bigint", "string", "boolean", "boolean")
    assert types["time_entry_id_2"] == "string"  # the field has the name of a column of the table


def test_no_fields_at_all(spark):
    df = spark.createDataFrame([(1, None)], "id long, extra string")
    assert field_columns(field_values(df, "extra", ["id"])) == []
    assert with_field_columns(df, "extra", []).columns == ["id"]
