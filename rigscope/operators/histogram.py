"""Equal-width histograms, global or one per group on the group's own range.

The input is scanned once: values are compressed to (value, count) with a
map-side partial count and the compressed table is written to the shared
folder.  Sensor readings repeat a small set of quantized values, so that table
is tiny; for continuous values it is at most one row per distinct value.  The
range and the binning both read the compressed table.  Empty bins are emitted
from ``sequence(0, bins - 1)`` per group.  The global form reads its range
through a scalar subquery, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.functions import binning

_V = "_hv"


def _values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct non-NaN values per group with their counts (``_hc``),
    materialized once."""
    v = F.col(value).cast("double")
    vals = df.select(*keys, v.alias(_V)).where(F.col(_V).isNotNull() & ~F.isnan(_V))
    return (vals.groupBy(*keys, _V).agg(F.count(F.lit(1)).alias("_hc"))
            .checkpoint(eager=True))


def histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Histogram of ``value`` over the whole table: bin, lo, hi, cnt.

    With no values the result is empty.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    vals = _values(df, [], value)
    rng = vals.agg(F.min(_V).alias("lo"), F.max(_V).alias("hi"))
    bounds = rng.select(F.struct("lo", "hi")).scalar()
    lo, hi = binning.bounds(bounds["lo"], bounds["hi"])
    counts = (vals.select(binning.bin_index(F.col(_V), lo, hi, bins).alias("bin"), "_hc")
              .groupBy("bin").agg(F.sum("_hc").alias("cnt")))
    lo_b, hi_b = binning.bounds(F.col("lo"), F.col("hi"))
    grid = rng.where(F.col("lo").isNotNull()).select(
        lo_b.alias("_lo"), hi_b.alias("_hi"),
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, "bin", "left")
    i = F.col("bin")
    return out.select(
        i.cast("int").alias("bin"),
        binning.edge(F.col("_lo"), F.col("_hi"), bins, i).alias("lo"),
        binning.edge(F.col("_lo"), F.col("_hi"), bins, i + 1).alias("hi"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"))


def grouped_histogram(df: DataFrame, keys: Sequence[str], value: str,
                      bins: int = 10) -> DataFrame:
    """One histogram per group, each on the group's own range.

    Returns keys, bin, lo, hi, cnt; groups without values get no rows.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    keys = list(keys)
    vals = _values(df, keys, value)
    rng = vals.groupBy(*keys).agg(F.min(_V).alias("_min"), F.max(_V).alias("_max"))
    lo_b, hi_b = binning.bounds(F.col("_min"), F.col("_max"))
    rng = rng.select(*keys, lo_b.alias("_lo"), hi_b.alias("_hi")).checkpoint(eager=True)
    binned = vals.join(rng, keys).select(
        *keys, binning.bin_index(F.col(_V), F.col("_lo"), F.col("_hi"), bins).alias("bin"), "_hc")
    counts = binned.groupBy(*keys, "bin").agg(F.sum("_hc").alias("cnt"))
    grid = rng.select(*keys, "_lo", "_hi",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    i = F.col("bin")
    return out.select(
        *keys, i.cast("int").alias("bin"),
        binning.edge(F.col("_lo"), F.col("_hi"), bins, i).alias("lo"),
        binning.edge(F.col("_lo"), F.col("_hi"), bins, i + 1).alias("hi"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"))
