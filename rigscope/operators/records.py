"""Operators over topic records as a batch table: lateness and re-sends.

Lateness is measured per partition in offset order against the largest
timestamp seen at any earlier offset.  The running maximum is computed in
blocks of offsets (a window per partition alone would put a whole partition in
one task): block maxima get a running maximum per partition over the small
block table, and each record combines that with the running maximum inside
its own block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigscope.functions import parsing

OFFSET_BLOCK = 1 << 16


def late_records(records: DataFrame, allowance_s: float = 5.0,
                 block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is more than ``allowance_s`` seconds earlier
    than the largest timestamp of any earlier offset in their partition."""
    off = F.col("offset")
    blk = ((off - F.pmod(off, F.lit(block_size))) / F.lit(block_size)).cast("bigint")
    rows = records.select("partition", "offset", "timestamp", blk.alias("_blk"))
    w_in = (Window.partitionBy("partition", "_blk").orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_max_in", F.max("timestamp").over(w_in))
    per_block = rows.groupBy("partition", "_blk").agg(F.max("timestamp").alias("_bmax"))
    w_b = (Window.partitionBy("partition").orderBy("_blk")
           .rowsBetween(Window.unboundedPreceding, -1))
    per_block = per_block.select("partition", "_blk", F.max("_bmax").over(w_b).alias("_max_before"))
    joined = rows.join(per_block, ["partition", "_blk"])
    prior = F.greatest("_max_in", "_max_before")
    lag_s = (F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    out = joined.select("partition", "offset", "timestamp", lag_s.alias("lag_s"))
    return out.where(F.col("lag_s") > allowance_s)


def dedupe_records(records: DataFrame) -> DataFrame:
    """Keep one record per (key, value, timestamp), NULLs equal: the one with
    the smallest (partition, offset).  The minimum is combined map-side, so a
    hot key costs no more than a cold one."""
    kept = records.groupBy("key", "value", "timestamp").agg(
        F.min(F.struct("partition", "offset")).alias("_first"))
    return kept.select(F.col("_first.partition").alias("partition"),
                       F.col("_first.offset").alias("offset"),
                       "timestamp", "key", "value")


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records with ``text`` (value as UTF-8, invalid sequences replaced
    by U+FFFD) and ``device`` (key decoded the same way)."""
    return records.select(
        "*",
        F.make_valid_utf8(F.col("value").cast("string")).alias("text"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("device"))


def valid_lines(records: DataFrame) -> DataFrame:
    """Records whose value is valid UTF-8 and a valid log line, parsed, with
    ``device`` from the key; NULL values, invalid UTF-8 and bad lines are
    dropped."""
    text = parsing.decode_utf8_strict(F.col("value"))
    device = F.make_valid_utf8(F.col("key").cast("string"))
    decoded = records.select("partition", "offset", "timestamp", device.alias("device"),
                             text.alias("text"))
    base = parsing.parse_lines(decoded, F.col("text"),
                               ["partition", "offset", "timestamp", "device", "text"], "_n")
    # A NULL text has no fields, so this drops it too. A condition on the text itself would
    # be moved below a watermark, which then would not see the dropped records.
    return base.where(parsing.is_complete(F.col("_n"))).drop("_n")
