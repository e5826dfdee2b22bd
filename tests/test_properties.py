"""Property tests: laws that must hold for any input Hypothesis builds."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rigscope.operators import histogram, logs, sequence

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)
axis = st.floats(min_value=-16, max_value=16, allow_nan=False)


@SETTINGS
@given(st.lists(st.tuples(finite, st.integers(0, 10 ** 9), axis, axis, axis), min_size=1,
                max_size=40))
def test_format_then_parse_is_identity_to_six_decimals(spark, rows):
    data = [("p", i, t, c, c % 18, c // 500, x, y, z) for i, (t, c, x, y, z) in enumerate(rows)]
    df = spark.createDataFrame(data, "path string, line_no long, time double, cycle long, "
                                     "conf long, run long, x double, y double, z double")
    back = {r["line_no"]: r for r in logs.clean_logs(logs.format_samples(df)).collect()}
    assert len(back) == len(data)
    for d in data:
        r = back[d[1]]
        for name, v in zip(("time", "x", "y", "z"), (d[2], d[6], d[7], d[8])):
            assert r[name] == float("%f" % v)
        assert (r["cycle"], r["conf"], r["run"]) == (d[3], d[4], d[5])


@SETTINGS
@given(st.lists(st.one_of(finite, st.just(math.nan)), min_size=1, max_size=60),
       st.integers(1, 12))
def test_histogram_counts_sum_to_the_values(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = histogram.histogram(df, "v", bins).collect()
    n = sum(1 for v in values if not math.isnan(v))
    assert sum(r["cnt"] for r in rows) == n
    assert len(rows) == (bins if n else 0)


@SETTINGS
@given(st.lists(st.sampled_from([-1.0, 0.0, 1.0, math.nan, -0.5]), min_size=1, max_size=50),
       st.integers(1, 9))
def test_segmentation_does_not_depend_on_the_block_size(spark, xs, block):
    df = spark.createDataFrame([("c", i, float(i), x, 0.0, 0.0) for i, x in enumerate(xs)],
                               "capture string, seq long, time double, x double, y double, z double")
    a = sorted((r["seq"], r["edge"], r["cycle"]) for r in sequence.segment(df, block_size=block).collect())
    b = sorted((r["seq"], r["edge"], r["cycle"]) for r in sequence.segment(df, block_size=1 << 16).collect())
    assert a == b
