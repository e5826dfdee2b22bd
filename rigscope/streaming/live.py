"""Live operators on the topic stream.

All of them take a streaming DataFrame of topic records (partition, offset,
timestamp, key, value) and return a streaming DataFrame, so the same code runs
on Kafka or on a replayed file stream, and also on a static table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigscope.functions import parsing
from rigscope.operators.records import decode_records, valid_lines
from rigscope.streaming.runner import start_append

WINDOW = "10 seconds"
SLIDE = "5 seconds"
LATENESS = "5 seconds"


def parse_stream(records: DataFrame) -> DataFrame:
    """Typed samples by position from each record, keeping partition, offset,
    timestamp and the rig (``device``, the key as text).  Bad or missing
    fields are NULL; undecodable bytes become U+FFFD."""
    dec = decode_records(records)
    keep = ["partition", "offset", "timestamp", "device"]
    return parsing.parse_lines(dec, F.col("text"), keep, "_n").drop("_n")


def measured_lines(records: DataFrame) -> DataFrame:
    """Valid log lines with a numeric time, as used for cycle measurement."""
    v = valid_lines(records)
    return v.where(~F.isnan("time"))


def with_lateness(stream: DataFrame, delay: str = LATENESS,
                  column: str = "timestamp") -> DataFrame:
    """Watermark on the record timestamp (not on the rig's own clock): state
    older than ``delay`` behind the newest record, valid or not, is closed and rows that
    arrive behind the watermark are dropped."""
    return stream.withWatermark(column, delay)


def _per_window(records: DataFrame, size: str, slide: str, lateness: str) -> DataFrame:
    """``windowed_cycles`` with the ``window`` itself, which carries the watermark on."""
    lines = measured_lines(with_lateness(records, lateness))
    return lines.groupBy(F.window("timestamp", size, slide), "device", "conf", "cycle").agg(
        F.min("time").alias("mint"), F.max("time").alias("maxt"),
        F.count(F.lit(1)).alias("n"))


def windowed_cycles(records: DataFrame, size: str = WINDOW, slide: str = SLIDE,
                    lateness: str = LATENESS) -> DataFrame:
    """First and last sample time of each cycle inside sliding event-time
    windows on the record timestamp, per rig.

    The watermark trails the largest timestamp by ``lateness``; a window is
    emitted once its end passes the watermark, and records older than the
    watermark are dropped.
    """
    agg = _per_window(records, size, slide, lateness)
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      "device", "conf", "cycle", "mint", "maxt", "n")


def slow_cycle_alarms(records: DataFrame, thresholds: DataFrame, size: str = WINDOW,
                      slide: str = SLIDE, lateness: str = LATENESS,
                      only_alarms: bool = False) -> DataFrame:
    """Every measured (window, rig, conf, cycle) whose configuration has a
    threshold, with ``alarm = duration_s > q99`` (a NaN threshold never
    alarms).  Thresholds are a static table fixed for the life of the query;
    publish a new version and restart to change them."""
    win = windowed_cycles(records, size, slide, lateness)
    th = thresholds.select("conf", F.col("q99").cast("double").alias("q99"))
    joined = win.join(th, "conf")
    duration = F.col("maxt") - F.col("mint")
    alarm = F.when(F.isnan("q99"), F.lit(False)).otherwise(duration > F.col("q99"))
    out = joined.select("window_start", "window_end", "device", "conf", "cycle", "q99",
                        duration.alias("duration_s"), alarm.alias("alarm"))
    return out.where(F.col("alarm")) if only_alarms else out


def first_alarms(records: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The alarms of :func:`slow_cycle_alarms`, but one for each unbroken series of windows.

    A slow cycle alarms in every window it touches. Each alarm is therefore also counted in
    the next window, by a second windowed aggregation over the first one's
    event time; where a window finds its own alarm alone, a series begins.
    """
    th = thresholds.select("conf", F.col("q99").cast("double").alias("q99"))
    duration = F.col("maxt") - F.col("mint")
    alarms = (_per_window(records, WINDOW, SLIDE, LATENESS).join(th, "conf").where(~F.isnan("q99") & (duration > F.col("q99")))
              .select("window", "device", "conf", "cycle", "q99", duration.alias("duration_s")))
    series = alarms.groupBy(F.window(F.window_time("window"), WINDOW, SLIDE).alias("seen"), "device", "conf", "cycle").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct(F.col("window.start").alias("start"), "q99", "duration_s")).alias("_last"))
    return series.where((F.col("_n") == 1) & (F.col("_last.start") == F.col("seen.start"))).select(
        F.col("seen.start").alias("window_start"), F.col("seen.end").alias("window_end"), "device", "conf", "cycle", "_last.q99", "_last.duration_s")


ALARM_MESSAGE = ("window_start timestamp, window_end timestamp, device string, conf bigint, cycle bigint, "
                 "q99 double, duration_s double")


def start_alarm_messages(records: DataFrame, thresholds: DataFrame, checkpoint: str, fmt: str = "kafka",
                         options: dict | None = None, interval: str | None = None) -> StreamingQuery:
    """Send one message per slow cycle, keyed by rig, to the sink named by the caller.

    Returns the running query, to watch and to stop. ``options`` are the sink's (servers and topic, or a path);
    without an ``interval`` like ``"10 seconds"`` the query ends once the present input is drained. After
    a restart with the same ``checkpoint`` no alarm is missing.
    """
    alarms = first_alarms(records, thresholds)
    messages = alarms.select(F.encode("device", "UTF-8").alias("key"), F.to_json(F.struct("*")).alias("value"))
    return start_append(messages, checkpoint, fmt, options, interval=interval)


def read_alarm_messages(messages: DataFrame) -> DataFrame:
    """The alarms that messages carry in ``value``."""
    return messages.select(F.from_json(F.col("value").cast("string"), ALARM_MESSAGE).alias("_alarm")).select("_alarm.*")


def cycle_extents(records: DataFrame) -> DataFrame:
    """Always-current extent of every cycle per rig, for update-mode output:
    record count, first and last record timestamp and duration."""
    lines = measured_lines(records)
    agg = lines.groupBy("device", "conf", "run", "cycle").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.min("time").alias("_mint"), F.max("time").alias("_maxt"))
    return agg.select("device", "conf", "run", "cycle", "n", "first_ts", "last_ts",
                      (F.col("_maxt") - F.col("_mint")).alias("duration"))


def closed_cycles(records: DataFrame, pause: str = "5 seconds", lateness: str = LATENESS) -> DataFrame:
    """Every cycle once, after its last record: rig, conf, run, cycle and duration.

    A cycle ends when no record of it came for ``pause``, so one whose numbers a restarted rig uses
    again is another cycle. Records later than ``lateness`` are dropped.
    """
    lines = measured_lines(with_lateness(records, lateness))
    span = lines.groupBy(F.session_window("timestamp", pause), "device", "conf", "run", "cycle").agg(
        F.min("time").alias("_first"), F.max("time").alias("_last"))
    return span.select("device", "conf", "run", "cycle", (F.col("_last") - F.col("_first")).alias("duration"))


def sampling_rate(records: DataFrame, size: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Per rig, valid samples per second in tumbling event-time windows.

    ``rate_hz`` counts records per second of topic time; ``rig_hz`` uses the
    rig's own clock, (n - 1) / (max(time) - min(time)), and is NULL for a
    single sample.  A rig polling well below its usual 1,475 Hz shows up
    within one window.
    """
    lines = measured_lines(with_lateness(records, lateness))
    agg = lines.groupBy(F.window("timestamp", size), "device").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("_mint"), F.max("time").alias("_maxt"))
    seconds = F.unix_micros(F.col("window.end")) - F.unix_micros(F.col("window.start"))
    span = F.col("_maxt") - F.col("_mint")
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "device", "n", (F.col("n") / (seconds / F.lit(1e6))).alias("rate_hz"),
        F.when(span > 0, (F.col("n") - 1) / span).alias("rig_hz"))
