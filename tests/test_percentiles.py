"""Exact nearest-rank percentiles from bucket histograms equal a brute-force sort."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from gridmeter.operators.reports import nearest_rank_percentiles

QS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5000, 5000).map(lambda x: x / 1000.0)),
        min_size=1,
        max_size=300,
    ),
    st.sampled_from([0.001, 0.5, 1.0, 7.0]),
)
def test_matches_sorting(spark, rows, coarse):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", QS, coarse=coarse).collect()}
    for g in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == g)
        assert got[g]["_count"] == len(values)
        assert got[g]["_max"] == values[-1]
        for name, q in QS.items():
            assert got[g][name] == values[max(math.ceil(q * len(values)), 1) - 1]
