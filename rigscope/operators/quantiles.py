"""Exact and approximate quantiles per group, and summary statistics.

Spark's exact ``percentile`` keeps every distinct value of a group in one hash
map on one task.  With a configuration that may hold a third of all cycles that
map is unbounded, so :func:`exact_quantiles` selects ranks instead:

1. One aggregation pass computes each group's size ``n`` and a bracket
   ``[a, b]`` around every wanted rank with ``percentile_approx`` (mergeable
   sketches of bounded size, combined map-side).
2. A second pass counts the values below ``a`` and keeps only values inside the
   bracket (about ``4 n / accuracy`` of them), compressed to (value, count).
3. A running count over that small candidate set finds the exact values at
   ranks ``floor(p (n - 1))`` and ``ceil(p (n - 1))``, which are interpolated
   linearly, as pandas, NumPy and Spark's ``percentile`` do.

Every bracket is checked to contain its ranks; a group whose sketch missed is
recomputed over its full range, so the answer is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_ACCURACY = 10000

_V = "_qv"
_N = "_qn"


def _clean_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    v = F.col(value).cast("double")
    return df.select(*keys, v.alias(_V)).where(F.col(_V).isNotNull() & ~F.isnan(_V))


def _select_ranks(vals: DataFrame, keys: Sequence[str], brackets: DataFrame,
                  ps: Sequence[float]) -> DataFrame:
    """Exact values at ranks r0 and r1 of every (group, prob) bracket.

    ``brackets`` has one row per group: keys, ``_n`` and arrays ``_a``/``_b``
    of bracket bounds, one entry per probability.  Returns keys, ``_pi``,
    ``_pos``, ``_r0``, ``_r1``, ``_v0``, ``_v1`` and ``_ok`` (False when the
    bracket did not contain both ranks).
    """
    k = len(ps)
    small = brackets
    joined = vals.join(small, list(keys))
    a = [F.col("_a")[i] for i in range(k)]
    b = [F.col("_b")[i] for i in range(k)]
    counts = joined.groupBy(*keys).agg(*[
        F.count(F.when(F.col(_V) < a[i], 1)).alias(f"_below{i}") for i in range(k)])
    ranks = brackets.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pi"),
                 (F.lit(ps[i]) * (F.col(_N) - 1)).alias("_pos"))
        for i in range(k)])))
    ranks = (ranks.withColumn("_r0", F.floor("_pos").cast("bigint"))
             .withColumn("_r1", F.ceil("_pos").cast("bigint")))
    below = counts.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pi"), F.col(f"_below{i}").alias("_below"))
        for i in range(k)])))
    hits = F.array(*[F.when((F.col(_V) >= a[i]) & (F.col(_V) <= b[i]), F.lit(i))
                     for i in range(k)])
    cand = (joined.select(*keys, _V, F.explode(F.array_compact(hits)).alias("_pi"))
            .groupBy(*keys, "_pi", _V).agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys, "_pi").orderBy(_V).rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_cum", F.sum("_c").over(w))
    cand = cand.join(below, [*keys, "_pi"]).join(ranks, [*keys, "_pi"])
    lo = F.col("_cum") - F.col("_c") + F.col("_below")   # first rank held by this value
    hi = F.col("_cum") + F.col("_below")                 # one past its last rank
    covers0 = (lo <= F.col("_r0")) & (F.col("_r0") < hi)
    covers1 = (lo <= F.col("_r1")) & (F.col("_r1") < hi)
    picked = cand.groupBy(*keys, "_pi", "_pos", "_r0", "_r1").agg(
        F.max(F.when(covers0, F.col(_V))).alias("_v0"),
        F.max(F.when(covers1, F.col(_V))).alias("_v1"))
    return picked.withColumn("_ok", F.col("_v0").isNotNull() & F.col("_v1").isNotNull())


def _interpolate() -> F.Column:
    pos, r0, r1 = F.col("_pos"), F.col("_r0").cast("double"), F.col("_r1").cast("double")
    return F.when(F.col("_r0") == F.col("_r1"), F.col("_v0")).otherwise(
        (r1 - pos) * F.col("_v0") + (pos - r0) * F.col("_v1"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group.

    ``probs`` maps output column names to probabilities in [0, 1].  NULL and
    NaN values are ignored; groups without values get no row.  Returns the keys
    and one double column per probability.  Runs two passes over ``df``
    (checkpoint it first if it is expensive to recompute).
    """
    names = list(probs)
    ps = [float(probs[k]) for k in names]
    if not ps or any(not 0.0 <= p <= 1.0 for p in ps):
        raise ValueError("probabilities must be in [0, 1]")
    keys = list(keys)
    k = len(ps)
    vals = _clean_values(df, keys, value)
    margin = 2.0 / accuracy
    lows = [max(0.0, p - margin) for p in ps]
    highs = [min(1.0, p + margin) for p in ps]
    approx = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_N),
        F.percentile_approx(_V, lows + highs, accuracy).alias("_ap"))
    brackets = approx.select(
        *keys, _N,
        F.array(*[F.col("_ap")[i] for i in range(k)]).alias("_a"),
        F.array(*[F.col("_ap")[k + i] for i in range(k)]).alias("_b"),
    ).checkpoint(eager=True)
    picked = _select_ranks(vals, keys, brackets, ps).checkpoint(eager=True)
    missed = picked.where(~F.col("_ok")).select(*keys).distinct()
    if missed.limit(1).count() > 0:
        # A sketch missed its rank bound: redo those groups over their full range.
        full = (brackets.join(missed, keys, "left_semi")
                .withColumn("_a", F.array_repeat(F.lit(-math.inf), k))
                .withColumn("_b", F.array_repeat(F.lit(math.inf), k)))
        redo = _select_ranks(vals.join(missed, keys, "left_semi"), keys, full, ps)
        picked = picked.where(F.col("_ok")).unionByName(redo)
    return picked.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_pi") == i, _interpolate())).alias(names[i])
        for i in range(k)])


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: Mapping[str, float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate quantiles with a rank error of about n / accuracy; each
    result is an observed value.  Also returns the exact count ``n``."""
    names = list(probs)
    vals = _clean_values(df, list(keys), value)
    agg = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(_V, [float(probs[k]) for k in names], accuracy).alias("_ap"))
    return agg.select(*keys, "n", *[F.col("_ap")[i].alias(n) for i, n in enumerate(names)])


def describe(df: DataFrame, keys: Sequence[str], value: str,
             accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max
    per group, like pandas ``describe``."""
    vals = _clean_values(df, list(keys), value)
    moments = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg(_V).alias("mean"),
        F.stddev_samp(_V).alias("std"), F.min(_V).alias("min"), F.max(_V).alias("max"))
    quarts = exact_quantiles(vals, keys, _V, {"q25": 0.25, "q50": 0.5, "q75": 0.75},
                             accuracy)
    out = moments.join(quarts, list(keys))
    std = F.when(F.col("count") > 1, F.col("std"))
    return out.select(*keys, "count", "mean", std.alias("std"), "min",
                      "q25", "q50", "q75", "max")
