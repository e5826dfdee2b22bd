"""Publishers and the outage report over several micro-batches and a restart. Records and readings are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from rigscope import schemas
from rigscope.functions.formatting import with_log_line
from rigscope.operators import sequence
from rigscope.sources import archive, topic
from rigscope.streaming import live, outages, publish, refit, runner

START = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
RECORDS = schemas.TOPIC_RECORDS


def records(spark, rows):
    """Rows of (rig, seconds, line) as topic records."""
    return spark.createDataFrame([("t", 0, i, START + dt.timedelta(seconds=s), bytearray(rig.encode()) if rig else None, bytearray(line.encode()))
                                  for i, (rig, s, line) in enumerate(rows)], RECORDS)


def fed(spark, folder, batches, run):
    """Write each batch as new files and run the job on them, with a restart in between."""
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(folder)
        run()


def test_late_records_correct_reported_outages(spark, scratch):
    root = f"{scratch}/silent"
    reports = []

    def run():
        stream = topic.read_topic_stream(spark, "parquet", path=f"{root}/in")
        runner.run_batches(stream, outages.outage_writer(root), f"{root}/checkpoint", output_mode="append")
        rows = spark.read.parquet(f"{root}/outages/epoch={len(reports)}").collect()
        reports.append({(r.device, r.silent_from.second, r.back_at and r.back_at.second, r.silence_s) for r in rows})

    fed(spark, f"{root}/in", [
        records(spark, [("a", 0, ""), ("b", 1, ""), ("b", 11, ""), (None, 30, "")]),  # ten seconds are no outage yet
        records(spark, [("a", 40, ""), ("b", 22, ""), ("b", 40.5, "")]),
        records(spark, [("a", 9, ""), ("a", 18, ""), ("a", 18, ""), ("b", 31, "")]),
        records(spark, [("a", 29, "")]),
    ], run)
    assert reports == [
        {("a", 0, None, 30.0), ("b", 11, None, 19.0)},
        {("a", 0, 40, 40.0), ("b", 11, 22, 11.0), ("b", 22, 40, 18.5)},
        {("a", 18, 40, 22.0), ("b", 11, 22, 11.0)},
        {("a", 18, 29, 11.0), ("a", 29, 40, 11.0), ("b", 11, 22, 11.0)},
    ]


def test_one_message_for_each_slow_cycle(spark, scratch):
    root = f"{scratch}/alarms"
    lines = [("a", s, f"{s}:7:0:1:1,1,1") for s in range(2, 14)]  # slow in each window from 8:00:00 on
    lines += [("a", s, f"{s}:8:0:1:1,1,1") for s in (21, 22, 41, 42)]  # slow twice, with a pause
    thresholds = spark.createDataFrame([(0, None, 0.5)], schemas.THRESHOLDS)
    sent = []

    def run():
        query = live.start_alarm_messages(topic.read_topic_stream(spark, "parquet", path=f"{root}/in"), thresholds,
                                          f"{root}/checkpoint", "parquet", {"path": f"{root}/topic"})
        query.awaitTermination()
        sent.append(live.read_alarm_messages(spark.read.schema("key binary, value string").parquet(f"{root}/topic")).collect())

    fed(spark, f"{root}/in", [records(spark, lines[:7]), records(spark, lines[7:]), records(spark, [("b", 90, "")])], run)
    first = (START - dt.timedelta(seconds=5)).replace(tzinfo=None)
    assert sorted((r.cycle, (r.window_start - first).total_seconds(), r.device) for r in sent[-1]) == [(7, 0.0, "a"), (8, 20.0, "a"), (8, 40.0, "a")]
    assert len(sent[0]) <= len(sent[1]) <= 3


def test_refits_from_sketches_reach_the_running_alarms(spark, scratch):
    root = f"{scratch}/sketches"
    rng = np.random.default_rng(12)
    durations = rng.uniform(0.06, 0.5, 4000)
    # Cycles of two samples, 200 a second; the second half takes twice as long.
    durations[2000:] *= 2
    lines = [("a", k / 200, f"{time:.9f}:{k}:3:0:1,1,1") for k, d in enumerate(durations) for time in (k, k + d)]
    thresholds = spark.createDataFrame([(3, "x", 9.0), (4, "kept", 1.5)], schemas.THRESHOLDS)
    fitted = []

    def run():
        def stream():
            return topic.read_topic_stream(spark, "parquet", path=f"{root}/in")

        runner.finish(
            runner.start_batches(live.closed_cycles(stream()), refit.sketch_writer(root, thresholds), f"{root}/checkpoint", "append"),
            runner.start_batches(live.windowed_cycles(stream()), refit.alarm_writer(spark, f"{root}/thresholds", thresholds, f"{root}/alarms"),
                                 f"{root}/alarm-checkpoint", "append"))
        fitted.append({r.conf: r for r in spark.read.parquet(archive.latest_version(spark, f"{root}/thresholds")).collect()})

    fed(spark, f"{root}/in", [records(spark, lines[:4000] + [("b", 30, "")]), records(spark, [(r, s + 40, v) for r, s, v in lines[4000:]] + [("b", 90, "")])], run)
    for found, known in zip(fitted, (durations[:2000], durations)):
        assert found[3].n_cycles == len(known) and abs((known <= found[3].q99).mean() - 0.99) < 0.005
        assert (found[4].q99, found[4].name, found[4].n_cycles) == (1.5, "kept", 0)
    assert spark.read.parquet(f"{root}/alarms").select("thresholds_version").distinct().count() >= 2


@pytest.mark.parametrize("size", [1, 333])
def test_labels_carry_on_across_batches_and_restarts(spark, scratch, size):
    root = f"{scratch}/published-{size}"
    x = np.sin(np.arange(1500) / 3)
    x[::97] = np.nan
    rows = [("c", i, i / 1000, float(v), 0.0, 1.0) for i, v in enumerate(x)] + [("d", i, i / 1000, -1.0, 0.0, 1.0) for i in range(20)]
    cuts = [0, size, 700, 701, len(rows)]
    readings = spark.createDataFrame(rows, schemas.RAW_READINGS)

    def run():
        stream = spark.readStream.schema(schemas.RAW_READINGS).parquet(f"{root}/in")
        runner.run_batches(stream, publish.reading_publisher(root, "parquet", {"path": f"{root}/topic"}), f"{root}/checkpoint", output_mode="append")

    # Each batch sends the last readings of the one before it again.
    fed(spark, f"{root}/in", [spark.createDataFrame(rows[max(0, s - 3):e], schemas.RAW_READINGS) for s, e in zip(cuts, cuts[1:])], run)
    whole = with_log_line(sequence.label_runs(sequence.segment(readings)), "value", keep=("capture", "seq"))
    got = spark.read.parquet(f"{root}/topic").collect()
    assert sorted((r.key.decode(), r.seq, r.value.decode()) for r in got) == sorted((r.capture, r.seq, r.value) for r in whole.collect())
