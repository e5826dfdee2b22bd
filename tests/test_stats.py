"""Exact and approximate quantiles, summaries and histograms against NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rigscope.operators import histogram, quantiles


def test_fixture_quantiles(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0, 10.0)], "g string, v double")
    q = quantiles.exact_quantiles(df, ["g"], "v", {"q95": 0.95, "q99": 0.99}).collect()[0]
    assert q["q95"] == pytest.approx(8.95) and q["q99"] == pytest.approx(9.79)
    d = quantiles.describe(df, ["g"], "v").collect()[0]
    assert (d["count"], d["mean"], d["min"], d["max"]) == (4, 4.0, 1.0, 10.0)
    assert d["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (d["q25"], d["q50"], d["q75"]) == pytest.approx((1.75, 2.5, 4.75))


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_exact_quantiles_match_numpy_with_a_hot_group(spark, accuracy):
    rng = random.Random(accuracy)
    rows = [("hot", round(rng.expovariate(10), 4)) for _ in range(20000)]
    rows += [(f"g{k}", rng.choice([0.1, 0.2, 0.2, 0.3, float(k)])) for k in range(30) for _ in range(k + 1)]
    rows += [("nan", float("nan")), ("nan", 5.0), ("nul", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q01": 0.01, "q50": 0.5, "q99": 0.99, "q100": 1.0}
    got = {r["g"]: r for r in quantiles.exact_quantiles(df, ["g"], "v", probs, accuracy).collect()}
    groups = {}
    for g, v in rows:
        if v is not None and v == v:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_approx_quantile_rank_error(spark):
    rng = random.Random(5)
    vals = [rng.random() for _ in range(20000)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    r = quantiles.approx_quantiles(df, ["g"], "v", {"q99": 0.99}).collect()[0]
    s = sorted(vals)
    rank = s.index(r["q99"]) + 1
    assert r["n"] == 20000 and abs(rank - 0.99 * 20000) <= 0.01 * 20000


def test_histogram_fixture_edges(spark):
    df = spark.createDataFrame([(i / 10,) for i in range(11)], "v double")
    rows = sorted(histogram.histogram(df, "v", 10).collect())
    assert [r["cnt"] for r in rows] == [1, 1, 2, 0, 1, 2, 1, 0, 1, 2]
    assert rows[-1]["hi"] == 1.0 and rows[0]["lo"] == 0.0


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    rows = sorted(histogram.histogram(df, "v", 10).collect())
    assert rows[0]["lo"] == 0.5 and rows[-1]["hi"] == 1.5
    assert [r["cnt"] for r in rows] == [0] * 5 + [2] + [0] * 4


def test_grouped_histogram_matches_numpy(spark):
    rng = random.Random(9)
    rows = [(g, rng.gauss(0, 1) * (g + 1)) for g in range(4) for _ in range(500)]
    rows += [(0, float("nan")), (1, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = histogram.grouped_histogram(df, ["g"], "v", 7).collect()
    for g in range(4):
        vals = np.array([v for k, v in rows if k == g and v is not None and v == v])
        want, edges = np.histogram(vals, bins=7)
        mine = sorted((r["bin"], r["cnt"], r["lo"]) for r in got if r["g"] == g)
        assert [c for _, c, _ in mine] == list(want)
        assert [lo for _, _, lo in mine] == pytest.approx(list(edges[:-1]))


def test_exact_quantiles_recover_when_a_sketch_misses(spark, monkeypatch):
    from pyspark.sql import functions as F

    def wrong_bracket(col, percentages, accuracy=10000):
        # Brackets that can never hold the wanted ranks force the full-range path.
        return F.array(*[F.min(col)] * len(percentages))

    monkeypatch.setattr(quantiles.F, "percentile_approx", wrong_bracket)
    vals = [float(v) for v in range(1, 101)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    got = quantiles.exact_quantiles(df, ["g"], "v", {"q50": 0.5, "q99": 0.99}).collect()[0]
    assert got["q50"] == pytest.approx(np.quantile(vals, 0.5))
    assert got["q99"] == pytest.approx(np.quantile(vals, 0.99))
