"""Running streaming queries to completion and reading their results.

Production jobs run with a processing-time trigger; replaying a recorded topic
or catching up uses ``availableNow``, which processes everything available,
runs the trailing no-data batch that closes event-time windows, and stops.
Both write to exactly-once sinks with a checkpoint, so a restart resumes after
the last committed batch without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_append(stream: DataFrame, checkpoint: str, fmt: str = "parquet", options: dict | None = None,
                 partition_by: Sequence[str] = (), interval: str | None = None) -> StreamingQuery:
    """Start an append-mode query into any sink and return its handle.

    ``options`` go to the sink: a path for files, servers and topic for Kafka.
    With an ``interval`` such as ``"10 seconds"`` the query runs until it is stopped,
    without one until the present input is drained.
    """
    writer = (stream.writeStream.outputMode("append").format(fmt).options(**(options or {}))
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def run_append(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
               partition_by: Sequence[str] = ()) -> None:
    """Run an append-mode query into a file sink until the input is drained."""
    q = start_append(stream, checkpoint, fmt, {"path": path}, partition_by)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "update",
                  available_now: bool = True) -> StreamingQuery:
    """Start a query whose micro-batches are handled by ``handler(df, epoch)``.

    The handler must be idempotent per epoch (overwrite what it wrote for that
    epoch), which makes the whole query exactly-once across restarts.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries that run at the same time; the first failure is raised and stops the others."""
    try:
        for q in queries:
            q.awaitTermination()
            if q.exception():
                raise q.exception()
    finally:
        for q in queries:
            q.stop()


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                checkpoint: str, output_mode: str = "update",
                available_now: bool = True) -> None:
    """As :func:`start_batches`, and wait for the end."""
    finish(start_batches(stream, handler, checkpoint, output_mode, available_now))


def changelog_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that stores each epoch's changed rows under
    ``root/epoch=<id>``, overwriting on replay."""
    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch={epoch}")
    return handle


def latest_per_key(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Compact a changelog: for every key, the row of the newest epoch."""
    log = spark.read.parquet(root)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    newest = log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return newest.drop("_rn", "epoch")
