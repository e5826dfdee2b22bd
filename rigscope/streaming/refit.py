"""Continuous refit of slow-cycle thresholds from live cycle extents.

Each micro-batch of changed cycle extents (rig, conf, run, cycle, duration)
is appended to a changelog partitioned by (conf, epoch); rewriting an epoch's
partitions makes a replayed batch idempotent.  Only the configurations the
batch touched are refitted: their changelog partitions are read (partition
pruning), the newest extent per cycle is kept and the exact in-band q99 is
taken.  Untouched configurations keep the thresholds of the previous
version, and every refit is published as a new immutable version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigscope.operators import baseline as bl
from rigscope.operators import cycles, quantiles
from rigscope.sources import archive as archive_io

KEYS = ["device", "conf", "run", "cycle"]


def refit_writer(spark: SparkSession, root: str, thresholds: DataFrame
                 ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler: log changed extents, refit touched
    configurations, publish thresholds under ``root/thresholds``."""
    base = thresholds.select("conf", "name", F.col("q99").cast("double").alias("q99"))

    def handle(batch: DataFrame, epoch: int) -> None:
        # The micro-batch is read three times below; keep it for the handler.
        changed = batch.persist()
        try:
            _refit(changed, epoch)
        finally:
            changed.unpersist()

    def _refit(changed: DataFrame, epoch: int) -> None:
        (changed.select(*KEYS, "duration", F.lit(epoch).cast("bigint").alias("epoch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("conf", "epoch").parquet(f"{root}/cycles"))
        touched = changed.select("conf").distinct()
        log = spark.read.parquet(f"{root}/cycles").join(
            touched, "conf", "left_semi")
        newest = log.groupBy(*KEYS).agg(F.max_by("duration", "epoch").alias("duration"))
        band = cycles.in_band(newest)
        fitted = quantiles.exact_quantiles(band, ["conf"], "duration", {"q99": 0.99})
        counts = band.groupBy("conf").agg(F.count(F.lit(1)).alias("n_cycles"))
        prev = archive_io.latest_version(spark, f"{root}/thresholds")
        if prev is None:
            start = bl.merge_thresholds(base, base.limit(0)).select(
                "conf", "name", "q99", "source", F.lit(0).cast("bigint").alias("n_cycles"))
        else:
            start = spark.read.parquet(prev).drop("epoch")
        kept = start.join(fitted.select("conf"), "conf", "left_anti")
        refit = (start.select("conf", "name").join(fitted, "conf", "right")
                 .join(counts, "conf", "left")
                 .select("conf", "name", "q99", F.lit("fitted").alias("source"),
                         F.coalesce("n_cycles", F.lit(0)).cast("bigint").alias("n_cycles")))
        out = kept.unionByName(refit).withColumn("epoch", F.lit(epoch).cast("bigint"))
        archive_io.publish_version(out, f"{root}/thresholds")

    return handle


def sketch_writer(root: str, thresholds: DataFrame, q: float = 0.99, k: int = 1000) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler for closed cycles (:func:`rigscope.streaming.live.closed_cycles`):
    refit without reading old cycles.

    A configuration's durations are kept as one KLL sketch, to which each micro-batch merges its own.
    The rank error is about 2 / ``k``, whatever the number of cycles, and a sketch takes a few
    kilobytes. ``root/sketches/epoch=<id>`` holds those of each micro-batch, from which a replayed
    one starts again; thresholds are published as versions under ``root/thresholds``.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        sketches = cycles.in_band(batch).groupBy("conf").agg(
            F.kll_sketch_agg_double("duration", k).alias("sketch"), F.count(F.lit(1)).alias("n_cycles"))
        if epoch:
            sketches = sketches.unionByName(spark.read.parquet(f"{root}/sketches/epoch={epoch - 1}"))
        path = f"{root}/sketches/epoch={epoch}"
        (sketches.groupBy("conf").agg(F.kll_merge_agg_double("sketch", k).alias("sketch"), F.sum("n_cycles").alias("n_cycles"))
         .write.mode("overwrite").parquet(path))
        known = spark.read.parquet(path)
        fitted = known.select("conf", F.lit(None).cast("string").alias("name"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("q99"))
        merged = bl.merge_thresholds(thresholds, fitted).join(known.select("conf", "n_cycles"), "conf", "left").fillna(0, ["n_cycles"])
        archive_io.publish_version(merged, f"{root}/thresholds")

    return handle


def alarm_writer(spark: SparkSession, thresholds_root: str, fallback: DataFrame, out_root: str
                 ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler for closed window measurements (the output of
    :func:`rigscope.streaming.live.windowed_cycles` in append mode): scores
    each micro-batch against the newest complete threshold version under
    ``thresholds_root`` (``fallback`` until one exists), so refits are swapped
    into the running alarm job without a restart.  Each epoch's alarms
    overwrite ``out_root/epoch=<id>``, which keeps replays idempotent."""
    def handle(windows: DataFrame, epoch: int) -> None:
        newest = archive_io.latest_version(spark, thresholds_root)
        th = spark.read.parquet(newest) if newest is not None else fallback
        th = th.select("conf", F.col("q99").cast("double").alias("q99"))
        duration = F.col("maxt") - F.col("mint")
        alarm = F.when(F.isnan("q99"), F.lit(False)).otherwise(duration > F.col("q99"))
        scored = windows.join(th, "conf").select(
            "window_start", "window_end", "device", "conf", "cycle", "q99",
            duration.alias("duration_s"), alarm.alias("alarm"),
            F.lit(newest or "initial").alias("thresholds_version"))
        scored.write.mode("overwrite").parquet(f"{out_root}/epoch={epoch}")
    return handle
