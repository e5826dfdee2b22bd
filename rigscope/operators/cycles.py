"""Cycle-level operators: durations, rankings, key collisions, per-run
profiles and the drive setpoint of each cycle.

A cycle's duration is the span between its first and last sample
(``max(time) - min(time)``), one sample interval short of its period and 0 for
a one-sample cycle.  Aggregations are partial on the map side, so samples shrink
to one row per cycle and task before any shuffle; the keys (conf, run, cycle)
spread even a configuration that holds most of the data over all reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigscope.functions import rig

CYCLE_KEYS = ("conf", "run", "cycle")
# Noise band used when fitting thresholds: lo < duration < hi, both strict.
BAND_LO = 0.05
BAND_HI = 100.0
# Cut that drops cycles spanning a clock jump from duration profiles.
LONG_CYCLE_CUT = 6000.0


def with_valid_time(samples: DataFrame) -> DataFrame:
    """Samples whose time is a number (NaN times are ignored for spans)."""
    return samples.where(F.col("time").isNotNull() & ~F.isnan("time"))


def durations(samples: DataFrame, keys: tuple[str, ...] = CYCLE_KEYS) -> DataFrame:
    """One row per distinct key: duration = max(time) - min(time).

    Repeated rows cannot change the result; NaN times are ignored.
    """
    return (with_valid_time(samples)
            .groupBy(*keys)
            .agg((F.max("time") - F.min("time")).alias("duration")))


def largest_first(df: DataFrame, col: str, *keys: str) -> DataFrame:
    """Sort by ``col`` descending, then by the given keys ascending."""
    return df.orderBy(F.col(col).desc(), *[F.col(k).asc() for k in keys])


def in_band(durs: DataFrame, lo: float = BAND_LO, hi: float = BAND_HI,
            col: str = "duration") -> DataFrame:
    """Keep lo < duration < hi (both strict; ``between`` would be inclusive)."""
    return durs.where((F.col(col) > lo) & (F.col(col) < hi))


def below(durs: DataFrame, cut: float = LONG_CYCLE_CUT, col: str = "duration") -> DataFrame:
    """Keep duration < cut; zero durations stay."""
    return durs.where(F.col(col) < cut)


def longest(durs: DataFrame, k: int = 20) -> DataFrame:
    """The k longest cycles, ties broken by conf, run, cycle; rank 1..k.

    The sort-with-limit becomes a per-partition top-k merged on one task, so
    only k rows per partition move.
    """
    top = largest_first(durs, "duration", *CYCLE_KEYS).limit(k)
    w = Window.orderBy(F.col("duration").desc(), *[F.col(c).asc() for c in CYCLE_KEYS])
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      *CYCLE_KEYS, "duration")


def key_collisions(samples: DataFrame) -> DataFrame:
    """Cycle keys whose rows come from two or more files (restarted sessions
    that reused run and cycle numbers).  Rows equal in (path, line_no) count
    once; rows without a full key are left out.

    The keys are found first, from one combined row per key and task; only
    their own lines are then shuffled one by one."""
    reused = (samples.groupBy(*CYCLE_KEYS)
              .agg(F.min("path").alias("_first"), F.max("path").alias("_last"))
              .where("_first != _last").select(*CYCLE_KEYS))
    per_line = samples.join(reused, list(CYCLE_KEYS), "left_semi").groupBy("path", "line_no").agg(
        *[F.first(c).alias(c) for c in ("conf", "run", "cycle", "time")])
    per_key_path = per_line.groupBy(*CYCLE_KEYS, "path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(~F.isnan("time"), F.col("time"))).alias("_tmin"),
        F.max(F.when(~F.isnan("time"), F.col("time"))).alias("_tmax"))
    per_key = per_key_path.groupBy(*CYCLE_KEYS).agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        (F.max("_tmax") - F.min("_tmin")).alias("duration"))
    return per_key.where(F.col("n_paths") >= 2)


def run_profile(durs: DataFrame, lo: float = BAND_LO, hi: float = BAND_HI) -> DataFrame:
    """Per (conf, run): cycle count, in-band count and min/mean/max duration."""
    d = F.col("duration")
    return durs.groupBy("conf", "run").agg(
        F.count(F.lit(1)).alias("n_cycles"),
        F.count(F.when((d > lo) & (d < hi), 1)).alias("n_band"),
        F.min(d).alias("min"), F.avg(d).alias("mean"), F.max(d).alias("max"))


def drive_setpoints(samples: DataFrame) -> DataFrame:
    """One row per distinct (conf, run, cycle) with the configuration's ratio
    and speed and the drive level the rig commanded for that cycle."""
    keys = samples.select(*CYCLE_KEYS).distinct()
    c = F.col
    return keys.select(
        *CYCLE_KEYS,
        rig.ratio_of(c("conf")).alias("ratio"),
        rig.speed_of(c("conf")).alias("speed"),
        rig.drive_setpoint(c("conf"), c("cycle")).alias("setpoint"),
    )


def periods(samples: DataFrame) -> DataFrame:
    """Start-to-start period of every cycle: the time from a cycle's first
    sample to the first sample of the next cycle number in the same
    (conf, run); NULL for the last cycle of a run.  Unlike the duration (the
    span inside a cycle) it includes the interval to the next sample.

    The window runs per (conf, run) over one row per cycle; a run holds a
    bounded number of cycles (500 on the rig), so no window grows with the
    archive.
    """
    per_cycle = with_valid_time(samples).groupBy(*CYCLE_KEYS).agg(
        F.min("time").alias("start"), (F.max("time") - F.min("time")).alias("duration"))
    w = Window.partitionBy("conf", "run").orderBy("cycle")
    nxt = F.lead("start").over(w)
    nxt_cycle = F.lead("cycle").over(w)
    return per_cycle.select(
        *CYCLE_KEYS, "start",
        F.when(nxt_cycle == F.col("cycle") + 1, nxt - F.col("start")).alias("period"),
        "duration")


def drive_response(durs: DataFrame) -> DataFrame:
    """Per configuration, the least-squares line of in-band duration over drive setpoint, and their correlation.

    Spark's regression aggregates keep central moments, which merge without loss
    of digits. All three are NULL where the setpoints are equal or the durations differ by less than 1e-7 s.
    """
    level = rig.drive_setpoint(F.col("conf"), F.col("cycle")).cast("double")
    cycles = in_band(durs).withColumn("_level", level).where("_level is not null")
    spread = F.max("_level") > F.min("_level")
    varied = spread & (F.max("duration") - F.min("duration") >= 1e-7)
    fits = {"slope": F.regr_slope("duration", "_level"), "intercept": F.regr_intercept("duration", "_level"), "corr": F.corr("_level", "duration")}
    return cycles.groupBy("conf").agg(F.count("*").alias("n_cycles"), *[F.when(varied, fit).alias(name) for name, fit in fits.items()])
