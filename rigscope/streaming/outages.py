"""Rigs that fall silent on the live topic.

What is known of a rig are the spans in which it was alive: neighbouring records no more
than ``SILENCE`` apart. A micro-batch adds its own spans to those before and merges what
now touches, so a late record shortens, splits or removes an outage reported
earlier. Only spans are carried on, a few rows a rig, however many records it sends.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds without a record after which a rig counts as silent.
SILENCE = 10


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def alive_spans(records: DataFrame, silence: int = SILENCE) -> DataFrame:
    """``device``, ``since`` and ``until`` of spans of records, not merged yet. Records
    without a key share the device NULL: they belong to no rig, but show that the topic is alive."""
    # No two records within one slot are further apart than the slot is long.
    slot = F.floor(F.unix_micros("timestamp") / (silence * 1_000_000))
    return records.groupBy(F.make_valid_utf8(F.col("key").cast("string")).alias("device"), slot.alias("_slot")).agg(
        F.min("timestamp").alias("since"), F.max("timestamp").alias("until")).drop("_slot")


def merge_spans(spans: DataFrame, silence: int = SILENCE) -> DataFrame:
    """Spans of a device that overlap or lie no more than ``silence`` seconds apart become one."""
    order = Window.partitionBy("device").orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(_seconds(F.col("since"), F.col("_before")) > silence, F.lit(True))
    numbered = spans.withColumn("_before", before).withColumn("_span", F.sum(apart.cast("int")).over(order))
    return numbered.groupBy("device", "_span").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_span")


def outages(spans: DataFrame, silence: int = SILENCE) -> DataFrame:
    """The gaps between merged spans. A rig silent at the latest record of the whole topic has one
    more, without ``back_at``, which lasts until that record."""
    latest = spans.agg(F.max("until")).scalar()
    back = F.lead("since").over(Window.partitionBy("device").orderBy("since"))
    gaps = spans.where("device is not null").select("device", F.col("until").alias("silent_from"), back.alias("back_at"))
    return gaps.withColumn("silence_s", _seconds(F.coalesce("back_at", latest), F.col("silent_from"))).where(F.col("silence_s") > silence)


def outage_writer(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler: after each micro-batch ``root/outages/epoch=<id>`` holds all
    outages as known by then, those that still last included. A batch replayed after
    a restart starts from the spans of the one before it and overwrites its own."""
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        known = [spark.read.parquet(f"{root}/alive/epoch={epoch - 1}")] if epoch else []
        alive = f"{root}/alive/epoch={epoch}"
        merge_spans(reduce(DataFrame.unionByName, known, alive_spans(batch))).write.mode("overwrite").parquet(alive)
        outages(spark.read.parquet(alive)).write.mode("overwrite").parquet(f"{root}/outages/epoch={epoch}")
    return handle
