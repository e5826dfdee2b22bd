"""The live topic: a streaming source and a publishing sink.

Records have the broker's shape: topic, partition, offset, timestamp, key and
value (bytes).  With the Kafka connector on the classpath the source is
``readStream.format('kafka')`` with caller-supplied options; a folder of
Parquet files with the same columns works as a file-stream stand-in, which is
how recorded topic dumps are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigscope import schemas


def read_topic_stream(spark: SparkSession, source_format: str = "kafka",
                      options: dict | None = None, path: str | None = None,
                      glob: str | None = None) -> DataFrame:
    """A streaming DataFrame of topic records.

    ``source_format='kafka'`` passes ``options`` (bootstrap servers, topic,
    security settings, ``maxOffsetsPerTrigger``) to the Kafka source.  Any
    other format reads files under ``path`` with the record schema, e.g.
    ``'parquet'``; ``glob`` filters file names.
    """
    reader = spark.readStream.options(**(options or {}))
    if source_format == "kafka":
        return reader.format("kafka").load()
    reader = reader.schema(schemas.TOPIC_RECORDS).format(source_format)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def publish(messages: DataFrame, sink_format: str = "kafka", options: dict | None = None,
            mode: str = "errorifexists") -> None:
    """Write ``key``/``value`` messages with a batch job.

    One task sends all messages of a key, in ``seq`` order; the sort spills, so a
    capture may be of any length.  The Kafka sink's producer raises on a
    failed delivery, which fails the task and the job. ``mode`` says what a file sink does
    with a folder that exists.
    """
    opts = dict(options or {})
    path = opts.pop("path", None)
    cols = ["key", "value"] + (["capture", "seq"] if sink_format != "kafka" else [])
    ordered = messages.repartition("key").sortWithinPartitions("key", "seq")
    writer = ordered.select(*cols).write.options(**opts)
    if sink_format == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode(mode).format(sink_format).save(path)
