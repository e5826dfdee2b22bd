"""Saving the live topic into the text archive, exactly once.

Each micro-batch writes its valid lines as text partitioned by conf under
``archive/epoch=<id>/``, a Parquet ledger of which record became which line,
and a count of skipped records.  Every write overwrites its epoch's folder, so
a batch replayed after a failure replaces its own output: with the checkpoint,
no record is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.functions import parsing
from rigscope.operators.records import valid_lines
from rigscope.sources.archive import clustered


def archive_lines(records: DataFrame) -> DataFrame:
    """Records that carry a valid line: partition, offset, conf and the line
    trimmed of characters at or below U+0020."""
    v = valid_lines(records)
    return v.select("partition", "offset", "conf",
                    parsing.trim_controls(F.col("text")).alias("value"))


def epoch_writer(root: str):
    """``foreachBatch`` handler that archives one micro-batch of records."""
    def handle(batch: DataFrame, epoch: int) -> None:
        marked = batch.select("partition", "offset", "value",
                              F.col("value").isNotNull().alias("_has"))
        lines = archive_lines(batch).persist()
        try:
            (clustered(lines, ["conf"], ["partition", "offset"])
             .select("conf", "value").write.mode("overwrite").partitionBy("conf")
             .option("compression", "gzip").text(f"{root}/archive/epoch={epoch}"))
            lines.write.mode("overwrite").parquet(f"{root}/ledger/epoch={epoch}")
            n_lines = lines.agg(F.count(F.lit(1))).scalar()
            (marked.agg(F.count(F.lit(1)).alias("n_records"))
             .select(F.lit(epoch).alias("epoch"), "n_records", n_lines.alias("n_lines"),
                     (F.col("n_records") - n_lines).alias("n_skipped"))
             .write.mode("overwrite").parquet(f"{root}/skipped/epoch={epoch}"))
        finally:
            lines.unpersist()
    return handle
