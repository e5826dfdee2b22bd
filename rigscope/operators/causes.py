"""Why a cycle took longer than its configuration's threshold allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.operators.cycles import CYCLE_KEYS, with_valid_time
from rigscope.operators.quantiles import exact_quantiles
from rigscope.operators.sequence import time_block, time_steps


def slow_cycle_causes(samples: DataFrame, slow: DataFrame) -> DataFrame:
    """Tell restarts and pauses in sampling from rotations that really were slow.

    ``slow`` holds the cycles in question with ``duration`` and ``q99``. Their samples, a
    small share of the archive, are picked out first. ``n_paths`` counts the files that hold the cycle;
    ``pause_s`` is the longest step between its distinct times less the median step. The cause is

    * ``restart``: the lines come from several files, so a restarted rig reused the cycle's key;
    * ``pause``: without the pause the cycle would have passed;
    * ``slow``: neither.

    A key that restarts reuse again and again may gather any number of samples: steps are taken in blocks of
    time, and their median by rank, so that no task holds them all.
    """
    keys = list(CYCLE_KEYS)
    lines = samples.select(*keys, "path", "time").join(slow.select(*keys), keys, "left_semi").checkpoint(eager=True)
    steps = time_steps(with_valid_time(lines), keys, "time", block=time_block("time")).checkpoint(eager=True)
    pauses = steps.groupBy(*keys).agg(F.max("step").alias("_longest")).join(exact_quantiles(steps, keys, "step", {"_median": 0.5}), keys)
    files = lines.select(*keys, "path").distinct().groupBy(*keys).agg(F.count("*").alias("n_paths"))
    cause = (F.when(F.col("n_paths") > 1, "restart")
             .when(F.col("duration") - F.col("pause_s") <= F.col("q99"), "pause").otherwise("slow"))
    return slow.join(files, keys).join(pauses, keys).withColumn("pause_s", F.col("_longest") - F.col("_median")).select(
        *keys, "duration", "q99", "n_paths", "pause_s", cause.alias("cause"))
