"""Loads and releases that stop part way, on tables made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from tidemark.sources.journal import AppendJournal
from tidemark.sources.releases import Releases
from tidemark.sources.targets import Target, append_table

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "sha string, v string, insert_date timestamp"


class Stop(Exception):
    pass


def rows_of(df):
    return Counter(tuple(r)[:2] for r in df.collect())


@pytest.mark.parametrize("written", [0, 1, 2, 3, 5])
def test_a_stopped_append_is_finished_copy_by_copy(spark, scratch, written):
    at, before = AT.replace(tzinfo=None), dt.datetime(2023, 1, 1)
    old = [("o", "old", before), ("o", "old", before)]
    new = [("a", "x", at), ("a", "x", at), ("a", "x", at), ("b", None, at), ("b", "y", at)]
    target, journal = Target(f"{scratch}/target"), AppendJournal(spark, f"{scratch}/journal")
    append_table(spark.createDataFrame(old, SCHEMA), target)

    def part(rows, to):
        append_table(spark.createDataFrame(new[:written], SCHEMA), to)
        raise Stop

    assert journal.finish("load", target) is None
    with pytest.raises(Stop):
        journal.append("load", spark.createDataFrame(new, SCHEMA), target, AT, write=part)
    assert journal.finish("another load", target) is None
    assert rows_of(journal.finish("load", target)) == Counter(r[:2] for r in new[written:])
    assert rows_of(spark.read.parquet(target.location)) == Counter(r[:2] for r in old + new)
    assert journal.finish("load", target) is None


def test_readers_see_whole_releases(spark, scratch):
    schema = spark.createDataFrame([], "n long").schema
    releases = Releases(spark, f"{scratch}/tables", {"a": schema, "b": schema})
    seen = lambda: {name: sorted(r.n for r in table.collect()) for name, table in releases.read().items()}
    numbers = lambda *n: spark.createDataFrame([(i,) for i in n], schema)
    assert seen() == {"a": [], "b": []}

    assert releases.publish({"a": numbers(1, 1), "b": numbers(2)}) == 1
    reader = releases.read()
    # The next release fails at its second table, after the first was written.
    broken = numbers(4).selectExpr("raise_error('no rows') AS n")
    with pytest.raises(Exception, match="no rows"):
        releases.publish({"a": numbers(3), "b": broken.selectExpr("CAST(n AS LONG) AS n")})
    assert seen() == {"a": [1, 1], "b": [2]}

    assert releases.publish({"a": numbers(), "b": numbers(5)}) == 2
    assert seen() == {"a": [], "b": [5]}
    assert sorted(r.n for r in reader["a"].collect()) == [1, 1]
    with pytest.raises(ValueError, match="exactly the tables"):
        releases.publish({"a": numbers(1)})
