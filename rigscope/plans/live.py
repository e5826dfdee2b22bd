"""Jobs over the live topic: batch reports on recorded records, and streaming
jobs that replay the recorded topic as a file stream to completion.

A streaming job reads ``stream_records`` with ``readStream`` (in production
the Kafka source, see :func:`rigscope.sources.topic.read_topic_stream`), runs
with a checkpoint into an exactly-once sink in the shared folder, and returns
the sink's content read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigscope import schemas, workspace
from rigscope.operators import records as rec
from rigscope.sources import archive as archive_io
from rigscope.sources import tables, topic
from rigscope.streaming import archive as stream_archive
from rigscope.streaming import live, outages, publish, refit, runner, segment


def _record_stream(spark: SparkSession, folder: str) -> DataFrame:
    return topic.read_topic_stream(spark, "parquet", path=tables.stream_path(folder, "stream_records"))


def _reading_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(schemas.RAW_READINGS).parquet(tables.stream_path(folder, "raw_readings"))


# --- batch reports on recorded records --------------------------------------

def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived after the 5 s lateness allowance of their
    partition had passed."""
    return rec.late_records(tables.topic_records(spark, folder))


def dedupe_stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records with producer re-sends dropped."""
    return rec.dedupe_records(tables.topic_records(spark, folder))


# --- streaming jobs ---------------------------------------------------------

def parse_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records parsed into typed samples, as a checkpointed stream."""
    root = workspace.new_path(spark, "parsed-stream")
    runner.run_append(live.parse_stream(_record_stream(spark, folder)), f"{root}/out",
                      f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "partition", "offset", "timestamp", "device", "time", "cycle", "conf", "run",
        "x", "y", "z")


def windowed_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sample time per cycle in sliding 10 s windows."""
    root = workspace.new_path(spark, "windowed-cycles")
    runner.run_append(live.windowed_cycles(_record_stream(spark, folder)), f"{root}/out",
                      f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "window_start", "window_end", "device", "conf", "cycle", "mint", "maxt", "n")


def live_slow_cycle_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Every measured window of every cycle, scored against the thresholds."""
    root = workspace.new_path(spark, "live-alarms")
    alarms = live.slow_cycle_alarms(_record_stream(spark, folder),
                                    tables.thresholds(spark, folder))
    runner.run_append(alarms, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "window_start", "window_end", "device", "conf", "cycle", "q99", "duration_s", "alarm")


def publish_live_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Send one alarm message per slow cycle to a topic, and return what the messages say."""
    root = workspace.new_path(spark, "alarm-messages")
    query = live.start_alarm_messages(_record_stream(spark, folder), tables.thresholds(spark, folder),
                                      f"{root}/checkpoint", "parquet", {"path": f"{root}/topic"})
    query.awaitTermination()
    return live.read_alarm_messages(spark.read.schema("key binary, value string").parquet(f"{root}/topic"))


def live_rig_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Rigs that fell silent on the topic for more than 10 s, as known after its last record."""
    root = workspace.new_path(spark, "outages")
    runner.run_batches(_record_stream(spark, folder), outages.outage_writer(root), f"{root}/checkpoint", output_mode="append")
    reports = spark.read.parquet(f"{root}/outages")
    return reports.where(F.col("epoch") == reports.agg(F.max("epoch")).scalar()).drop("epoch")


def live_publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish raw readings as they arrive, labelled and printed like the rig does, and return the messages."""
    root = workspace.new_path(spark, "reading-messages")
    runner.run_batches(_reading_stream(spark, folder), publish.reading_publisher(root, "parquet", {"path": f"{root}/topic"}),
                       f"{root}/checkpoint", output_mode="append")
    return spark.read.parquet(f"{root}/topic").select("key", "value", "seq")


def live_sampling_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per rig, samples per second in tumbling 10 s windows of the live topic."""
    root = workspace.new_path(spark, "live-rate")
    runner.run_append(live.sampling_rate(_record_stream(spark, folder)), f"{root}/out",
                      f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "window_start", "window_end", "device", "n", "rate_hz", "rig_hz")


def live_cycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Always-current duration per (rig, conf, run, cycle), kept as an
    update-mode changelog and compacted to the newest row per cycle."""
    root = workspace.new_path(spark, "live-durations")
    keys = ["device", "conf", "run", "cycle"]
    runner.run_batches(live.cycle_extents(_record_stream(spark, folder)),
                       runner.changelog_writer(f"{root}/changes"), f"{root}/checkpoint",
                       output_mode="update")
    return runner.latest_per_key(spark, f"{root}/changes", keys).select(
        *keys, "n", "first_ts", "last_ts", "duration")


def stream_to_archive(spark: SparkSession, folder: str,
                      target: str | None = None) -> DataFrame:
    """Save the topic into the text archive partitioned by conf, exactly once;
    returns the ledger of archived records."""
    root = target or workspace.new_path(spark, "topic-archive")
    runner.run_batches(_record_stream(spark, folder), stream_archive.epoch_writer(root),
                       f"{root}/checkpoint", output_mode="append")
    return spark.read.parquet(f"{root}/ledger").select("partition", "offset", "conf", "value")


def live_segment_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings labelled online with cycle, run and conf, carrying each
    capture's counters across micro-batches and restarts."""
    root = workspace.new_path(spark, "live-segments")
    labelled = segment.segment_stream(_reading_stream(spark, folder))
    runner.run_append(labelled, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "capture", "seq", "edge", "cycle", "run", "conf")


def live_threshold_refit(spark: SparkSession, folder: str,
                         target: str | None = None) -> DataFrame:
    """Refit each configuration's q99 from live cycles as they complete and
    publish every refit as a new threshold version.

    Each micro-batch appends its changed cycle extents to a changelog
    partitioned by (conf, epoch); rewriting an epoch's partitions makes a
    replayed batch idempotent.  Only the configurations the batch touched are
    refitted: their changelog partitions are read (partition pruning), the
    newest extent per cycle is kept, and the exact in-band q99 is taken.
    Untouched configurations keep the thresholds of the previous version.  An
    alarm job picks up the newest complete version when it restarts.  Returns
    the last published thresholds with the number of cycles each fit used.
    A second stream scores closed cycle windows against the newest threshold
    version at every micro-batch (see :func:`rigscope.streaming.refit.alarm_writer`),
    writing the alarms under ``<target>/alarms``.
    """
    root = target or workspace.new_path(spark, "threshold-refit")
    handle = refit.refit_writer(spark, root, tables.thresholds(spark, folder))
    # The alarm job reads the newest threshold version at every micro-batch.
    alarms = refit.alarm_writer(spark, f"{root}/thresholds", tables.thresholds(spark, folder),
                                f"{root}/alarms")
    runner.finish(
        runner.start_batches(live.cycle_extents(_record_stream(spark, folder)), handle,
                             f"{root}/checkpoint", output_mode="update"),
        runner.start_batches(live.windowed_cycles(_record_stream(spark, folder)), alarms,
                             f"{root}/alarm-checkpoint", output_mode="append"))
    return spark.read.parquet(archive_io.latest_version(spark, f"{root}/thresholds"))


def live_sketch_thresholds(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """As :func:`live_threshold_refit` for topics that run for years: durations of closed
    cycles are kept in sketches, so no refit reads old cycles, at a rank error of
    about 0.2 %. Alarms are scored at the same time, with the newest thresholds."""
    root = target or workspace.new_path(spark, "sketch-refit")
    thresholds = tables.thresholds(spark, folder)
    runner.finish(
        runner.start_batches(live.closed_cycles(_record_stream(spark, folder)), refit.sketch_writer(root, thresholds),
                             f"{root}/checkpoint", output_mode="append"),
        runner.start_batches(live.windowed_cycles(_record_stream(spark, folder)),
                             refit.alarm_writer(spark, f"{root}/thresholds", thresholds, f"{root}/alarms"),
                             f"{root}/alarm-checkpoint", output_mode="append"))
    return spark.read.parquet(archive_io.latest_version(spark, f"{root}/thresholds")).select("conf", "name", "q99", "source", "n_cycles")
