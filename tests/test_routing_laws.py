from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.routing import route_rows, unrouted_rows
from tidemark.plans import timesheets
from tidemark.plans.declarations import VERTICAL_ROUTES
from tidemark.sources.tables import RawTables

VALUES = [v for v, _ in VERTICAL_ROUTES] + ["bank", "Bank ", " SOC-ISO", "HiTrust", "", "Unassigned", None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(VALUES), max_size=40), st.integers(min_value=1, max_value=9))
def test_routed_plus_unrouted_is_the_input(spark, verticals, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(verticals)], "id bigint, vertical string")
    df = df.repartition(parts)
    routed = route_rows(df, "vertical", VERTICAL_ROUTES, ["id", "vertical"])
    dropped = unrouted_rows(df, "vertical", VERTICAL_ROUTES, ["id", "vertical"])
    ids = sorted([r[1] for r in routed.collect()] + [r[0] for r in dropped.collect()])
    assert ids == list(range(len(verticals)))
    assert all(v in dict(VERTICAL_ROUTES) for v in [r[2] for r in routed.collect()])


def test_route_result_independent_of_partitioning(spark, data_root):
    source = str(data_root / "odd")
    a = timesheets.route_timesheet_rows(spark, source)
    raw = RawTables(spark, source)("timesheet_entries").repartition(11)
    b = route_rows(raw, "vertical", VERTICAL_ROUTES, ["time_entry_id", "loaded_at", "vertical"]).select(*a.columns)
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    total = raw.count()
    assert a.count() + timesheets.unrouted(raw).count() == total
