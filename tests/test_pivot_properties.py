"""The join-free latest pivot equals the pivot of the latest rows, on generated version sets."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from conformer.operators.pivots import AttributeSpec, latest_tristate_pivot, tristate_pivot
from conformer.operators.versions import latest_effective

SPECS = (AttributeSpec("a", "T-A", "v1"), AttributeSpec("b", "T-B", "v2"))
SCHEMA = "k string, t string, d date, v1 string, v2 string, m timestamp_ntz, deleted boolean"

row = st.tuples(
    st.sampled_from(["e1", "e2", "e3"]),
    st.sampled_from(["T-A", "T-B", "OTHER"]),
    st.sampled_from([dt.date(2023, 1, 1), dt.date(2024, 6, 1), dt.date(2030, 1, 1)]),
    st.sampled_from([None, "", "  ", "x", " y ", "z"]),
    st.sampled_from([None, "", "p", "q "]),
    st.sampled_from([None, dt.datetime(2024, 1, 1), dt.datetime(2024, 9, 9, 9, 9, 9, 123456)]),
    st.sampled_from([True, False, None]),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=0, max_size=25))
def test_latest_pivot_matches_definition(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    pivoted = df.where(df.t.isin([s.attr_type for s in SPECS]))
    expected = tristate_pivot(latest_effective(pivoted, ["k", "t"], "d"), "k", SPECS, type_col="t", modified_col="m")
    got = latest_tristate_pivot(df, "k", SPECS, "d", type_col="t", modified_col="m")
    assert sorted(got.collect()) == sorted(expected.collect())
