"""Publishing raw readings continuously, labelled as the rig labels them.

Each micro-batch is labelled by the same distributed job as a finished
recording, so a capture of any length is spread over tasks. What labelling needs from before
is the last reading of each capture: it is put before the new ones, and the cycle count goes on from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.functions.formatting import with_log_line
from rigscope.operators import sequence
from rigscope.sources import topic

_CARRIED = "capture string, last_seq bigint, positive boolean, cycles bigint"


def label_more(readings: DataFrame, carried: DataFrame) -> DataFrame:
    """New readings labelled with edge, cycle, run and conf, given each capture's last reading.

    ``carried`` has ``capture``, ``last_seq``, ``positive`` (the sign of its x) and ``cycles``. Readings
    whose seq is not above ``last_seq`` are dropped.
    """
    joined = readings.select("capture", "seq", "time", "x", "y", "z").join(carried, "capture", "left")
    fresh = joined.where("last_seq is null or seq > last_seq").select("capture", "seq", "time", "x", "y", "z")
    lead = carried.select("capture", F.col("last_seq").alias("seq"), F.when(F.col("positive"), 1.0).otherwise(-1.0).alias("x"))
    counted = sequence.segment(fresh.unionByName(lead, allowMissingColumns=True)).join(carried, "capture", "left")
    # A positive last reading opens a cycle here that has been counted before.
    before = F.coalesce(F.col("cycles") - F.col("positive").cast("int"), F.lit(0))
    new = counted.where("last_seq is null or seq > last_seq").withColumn("cycle", F.col("cycle") + before)
    return sequence.label_runs(new.drop("last_seq", "positive", "cycles"))


def reading_publisher(root: str, sink_format: str = "kafka", options: dict | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that sends each new reading as a log line, keyed by capture, in seq order.

    ``options`` are the sink's; a file sink gets a folder for each batch below its ``path``. A failed delivery fails the
    query. ``root`` keeps the last readings of each epoch: a batch replayed after a restart finds those
    of the epoch before it, and so repeats its labels. Files of a replayed batch are replaced; a broker gets its messages again.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried = spark.read.schema(_CARRIED).parquet(f"{root}/carried/epoch={epoch - 1}") if epoch else spark.createDataFrame([], _CARRIED)
        labelled = f"{root}/labelled/epoch={epoch}"
        label_more(batch, carried).write.mode("overwrite").parquet(labelled)
        new = spark.read.parquet(labelled)
        lines = with_log_line(new, "value", keep=("capture", "seq"))
        target = dict(options or {})
        if "path" in target:
            target["path"] = f"{target['path']}/epoch={epoch}"
        topic.publish(lines.select(F.encode("capture", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "capture", "seq"),
                      sink_format, target, mode="overwrite")
        last = new.groupBy("capture").agg(F.max(F.struct("seq", F.coalesce((F.col("x") >= 0) & ~F.isnan("x"), F.lit(False)), "cycle")).alias("_last"))
        last = last.select("capture", "_last.*").toDF("capture", "last_seq", "positive", "cycles")
        (carried.join(last, "capture", "left_anti").unionByName(last)
         .write.mode("overwrite").parquet(f"{root}/carried/epoch={epoch}"))
    return handle
