"""Slow-cycle thresholds: fitting, naming, scoring, alarm rates, drift and
merging into the live threshold table.

A configuration's threshold is the exact 99th percentile of its cycle
durations inside the noise band 0.05 < d < 100.  The band applies to fitting
only; scoring compares every cycle, in band or not, strictly with ``>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.operators import cycles
from rigscope.operators.quantiles import approx_quantiles, exact_quantiles


def name_per_conf(names: DataFrame) -> DataFrame:
    """One name per configuration: the smallest by code point, as stored."""
    return names.where(F.col("conf").isNotNull()).groupBy("conf").agg(
        F.min("name").alias("name"))


def attach_names(per_conf: DataFrame, names: DataFrame) -> DataFrame:
    """Left-join one name per configuration; unknown configurations get NULL."""
    return per_conf.join(name_per_conf(names), "conf", "left")


def fit_q99(durations: DataFrame, q: float = 0.99, lo: float = cycles.BAND_LO,
            hi: float = cycles.BAND_HI) -> DataFrame:
    """Exact in-band q-quantile of durations per configuration: conf, q99."""
    band = cycles.in_band(durations, lo, hi)
    return exact_quantiles(band, ["conf"], "duration", {"q99": q})


def fit_baseline(durations: DataFrame, names: DataFrame, q: float = 0.99,
                 lo: float = cycles.BAND_LO, hi: float = cycles.BAND_HI) -> DataFrame:
    """Baseline table: conf, name, q99 for every configuration with in-band
    cycles."""
    fitted = fit_q99(durations, q, lo, hi)
    return attach_names(fitted, names).select("conf", "name", "q99")


def approx_baseline(durations: DataFrame, q: float = 0.99, lo: float = cycles.BAND_LO,
                    hi: float = cycles.BAND_HI, accuracy: int = 10000) -> DataFrame:
    """Approximate in-band q99 with the exact in-band cycle count, for archives
    where even the exact rank selection is too costly."""
    band = cycles.in_band(durations, lo, hi)
    out = approx_quantiles(band, ["conf"], "duration", {"q99": q}, accuracy)
    return out.select("conf", F.col("n").alias("n_cycles"), "q99")


def score(durations: DataFrame, baseline: DataFrame, only_alarms: bool = False) -> DataFrame:
    """Every cycle of a configuration that has a threshold, with its alarm.

    ``alarm = duration > q99``; a NaN threshold never alarms and a NULL one
    gives a NULL alarm.  The baseline has one row per configuration, so it is
    broadcast after a size check.
    """
    base = baseline.select("conf", F.col("q99").cast("double").alias("q99"))
    joined = durations.join(base, "conf")
    alarm = F.when(F.isnan("q99"), F.lit(False)).otherwise(F.col("duration") > F.col("q99"))
    out = joined.select("conf", "run", "cycle", "duration", "q99", alarm.alias("alarm"))
    return out.where(F.col("alarm")) if only_alarms else out


def alarm_rates(scored: DataFrame) -> DataFrame:
    """Per configuration: cycles scored, alarms raised and their share."""
    out = scored.groupBy("conf").agg(
        F.max("q99").alias("q99"),
        F.count(F.lit(1)).alias("n_cycles"),
        F.count(F.when(F.col("alarm"), 1)).alias("n_alarms"))
    return out.select("conf", "q99", "n_cycles", "n_alarms",
                      (F.col("n_alarms") / F.col("n_cycles")).alias("rate"))


def drift(thresholds: DataFrame, fitted: DataFrame) -> DataFrame:
    """Live thresholds next to freshly fitted ones, per configuration; the ratio to
    a threshold of 0 is NULL."""
    old = thresholds.select("conf", F.col("q99").cast("double").alias("old_q99"))
    new = fitted.select("conf", F.col("q99").alias("new_q99"))
    both = old.join(new, "conf", "full_outer")
    return both.select("conf", "old_q99", "new_q99",
                       F.try_divide("new_q99", "old_q99").alias("ratio"))


def merge_thresholds(thresholds: DataFrame, fitted: DataFrame) -> DataFrame:
    """Upsert fitted baselines into the threshold table by conf.

    Fitted configurations take the new q99 (keeping an existing name when it is
    not NULL); the others keep their row, with q99 widened to double.
    """
    old = thresholds.select("conf", F.col("name").alias("_old_name"),
                            F.col("q99").cast("double").alias("_old_q99"))
    new = fitted.select("conf", F.col("name").alias("_new_name"),
                        F.col("q99").alias("_new_q99"), F.lit(True).alias("_fitted"))
    both = old.join(new, "conf", "full_outer")
    fitted_row = F.coalesce(F.col("_fitted"), F.lit(False))
    return both.select(
        "conf",
        F.when(fitted_row, F.coalesce("_old_name", "_new_name")).otherwise(F.col("_old_name"))
        .alias("name"),
        F.when(fitted_row, F.col("_new_q99")).otherwise(F.col("_old_q99")).alias("q99"),
        F.when(fitted_row, F.lit("fitted")).otherwise(F.lit("kept")).alias("source"))


def backtest(durs: DataFrame) -> DataFrame:
    """Try thresholds on runs they have not seen: per configuration, the in-band q99 of all
    runs but the newest, and how many cycles of the newest would raise an alarm.

    ``durs`` is read several times; checkpoint it first if it is expensive.
    """
    newest = durs.groupBy("conf").agg(F.max("run").alias("run"))
    marked = durs.join(newest.withColumnRenamed("run", "newest"), "conf")
    earlier = cycles.in_band(marked.where("run < newest"))
    fitted = exact_quantiles(earlier, ["conf"], "duration", {"q99": 0.99})
    scored = marked.join(fitted, "conf", "left")
    is_newest = F.col("run") == F.col("newest")
    in_fit = ~is_newest & (F.col("duration") > cycles.BAND_LO) & (F.col("duration") < cycles.BAND_HI)
    alarm = is_newest & ~F.isnan("duration") & (F.col("duration") > F.col("q99"))
    return scored.groupBy("conf", F.col("newest").alias("run")).agg(
        F.count(F.when(in_fit, 1)).alias("n_fit"), F.max("q99").alias("q99"), F.count(F.when(is_newest, 1)).alias("n_cycles"),
        F.when(F.max("q99").isNotNull(), F.count(F.when(alarm, 1))).alias("n_alarms"))
