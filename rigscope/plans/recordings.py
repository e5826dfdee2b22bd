"""Batch jobs over raw recordings (``raw_readings``) and register dumps.

Recordings are ordered by ``seq`` within a capture.  Positions and cycle
numbers are computed in blocks of consecutive readings (see
:mod:`rigscope.operators.sequence`), so a very long capture never lands in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigscope import workspace
from rigscope.functions.formatting import with_log_line
from rigscope.operators import orders, registers, sequence, spectral
from rigscope.operators.quantiles import exact_quantiles
from rigscope.sources import archive as archive_io
from rigscope.sources import tables

CAPTURE = ["capture"]


def segment_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle number of every reading by rising zero crossings of x."""
    seg = sequence.segment(tables.raw_readings(spark, folder))
    return seg.select("capture", "seq", "edge", "cycle")


def labelled_readings(readings: DataFrame) -> DataFrame:
    """Readings labelled like the rig: edge, cycle, run and conf."""
    return sequence.label_runs(sequence.segment(readings))


def _log_lines_of(labelled: DataFrame) -> DataFrame:
    return with_log_line(labelled, "value", keep=("capture", "seq", "conf"))


def archive_raw_readings(spark: SparkSession, folder: str,
                         target: str | None = None) -> DataFrame:
    """Label recordings, print them as log lines and write them to a gzip
    text archive partitioned by conf.  Returns the written lines with their
    capture and seq."""
    root = target or workspace.new_path(spark, "readings-archive")
    lines = _log_lines_of(labelled_readings(tables.raw_readings(spark, folder)))
    lines = lines.checkpoint(eager=True)
    archive_io.write_log_text(lines, f"{root}/text", partition_by=("conf",),
                              order_by=("capture", "seq"))
    return lines


def publish_raw_readings(spark: SparkSession, folder: str, sink_format: str = "parquet",
                         options: dict | None = None) -> DataFrame:
    """Label recordings and publish one message per reading, keyed by
    capture, to a topic sink named by the caller.  Returns the messages sent.

    With the Kafka format (``sink_format='kafka'`` and ``topic`` plus
    ``kafka.bootstrap.servers`` in ``options``) a failed delivery fails the
    write job.  Without options the messages are written as a Parquet topic
    folder in the shared folder.
    """
    from rigscope.sources import topic
    lines = _log_lines_of(labelled_readings(tables.raw_readings(spark, folder)))
    messages = lines.select(F.encode("capture", "UTF-8").alias("key"),
                            F.encode("value", "UTF-8").alias("value"), "seq", "capture")
    messages = messages.checkpoint(eager=True)
    opts = dict(options or {})
    if sink_format != "kafka" and "path" not in opts:
        opts["path"] = workspace.new_path(spark, "topic")
    topic.publish(messages, sink_format, opts)
    return messages.select("key", "value", "seq")


def sampling_rate(spark: SparkSession, folder: str, block: int = 10000) -> DataFrame:
    """Readings per second of each recording over consecutive blocks."""
    return sequence.sampling_rate(tables.raw_readings(spark, folder), block)


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Lost, re-sent and NaN readings per recording."""
    return sequence.reading_gaps(tables.raw_readings(spark, folder))


def slice_series(spark: SparkSession, folder: str, start: int = 0,
                 end: int | None = 2000) -> DataFrame:
    """Channel traces of each recording by 0-based position in [start, end)."""
    s = sequence.slice_positions(tables.raw_readings(spark, folder), CAPTURE, "seq",
                                 start, end)
    return s.select("capture", "idx", "seq", "x", "y", "z")


def phase_portrait(spark: SparkSession, folder: str, start: int = 0,
                   end: int | None = 2500) -> DataFrame:
    """The x-y orbit of each recording over positions [start, end)."""
    s = sequence.slice_positions(tables.raw_readings(spark, folder), CAPTURE, "seq",
                                 start, end)
    return s.select("capture", "idx", "x", "y")


def unrolled_portrait(spark: SparkSession, folder: str, start: int = 35000,
                      end: int | None = 40000, offset: float = 2.0) -> DataFrame:
    """The x-y orbit spread out by cycle (u = x + offset * cycle) over
    positions [start, end)."""
    seg = sequence.segment(tables.raw_readings(spark, folder), with_idx=True)
    keep = F.col("idx") >= start
    if end is not None:
        keep = keep & (F.col("idx") < end)
    return seg.where(keep).select(
        "capture", "idx", "cycle",
        (F.col("x") + F.lit(float(offset)) * F.col("cycle")).alias("u"), "y")


def _reading_series(spark: SparkSession, folder: str) -> DataFrame:
    return sequence.positions(tables.raw_readings(spark, folder), CAPTURE, "seq")


def spectrogram(spark: SparkSession, folder: str, fs: float = spectral.DEFAULT_FS,
                nperseg: int = spectral.DEFAULT_NPERSEG) -> DataFrame:
    """Short-time Fourier magnitude of x for every recording."""
    return spectral.spectrogram(_reading_series(spark, folder), CAPTURE, fs=fs,
                                nperseg=nperseg)


def dominant_frequency(spark: SparkSession, folder: str, fs: float = spectral.DEFAULT_FS,
                       nperseg: int = spectral.DEFAULT_NPERSEG) -> DataFrame:
    """Strongest non-zero frequency of every spectrogram frame."""
    return spectral.dominant_frequency(_reading_series(spark, folder), CAPTURE, fs=fs,
                                       nperseg=nperseg)


def spectrogram_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Rotation speed over whole recordings: the smoothed track of the dominant frequency, and turns per second.

    The spectrogram counts readings as if 100 came a second; the capture's median time step tells how many did.
    """
    readings = tables.long_recordings(spark, folder)
    steps = sequence.time_steps(readings).checkpoint(eager=True)
    step = exact_quantiles(steps, CAPTURE, "step", {"step": 0.5})
    track = spectral.ridge(sequence.positions(readings, CAPTURE, "seq"), CAPTURE)
    speed = F.try_divide(F.col("freq"), F.col("step") * spectral.DEFAULT_FS)
    return track.join(step, CAPTURE, "left").select("capture", "frame", "t", "freq", speed.alias("speed_hz"))


def order_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Vibration of every turn at multiples of its own rotation speed."""
    return orders.harmonics(tables.long_recordings(spark, folder))


def decode_register_dumps(spark: SparkSession, folder: str, afs_sel: int = 3) -> DataFrame:
    """Register dumps decoded into g, degrees Celsius and raw gyro counts."""
    return registers.decode(tables.register_dumps(spark, folder), afs_sel)


def register_traces(spark: SparkSession, folder: str, start: int = 0,
                    end: int | None = 2000) -> DataFrame:
    """Decoded channels of each dump by 0-based line position in [start, end)."""
    dump = tables.register_dumps(spark, folder)
    s = sequence.slice_positions(dump, ["path"], "line_no", start, end)
    return registers.decode(s, 3, keep=("path", "idx"))
