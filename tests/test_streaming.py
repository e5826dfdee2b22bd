"""Streaming jobs fed one micro-batch at a time, restarting from the
checkpoint between batches."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from rigscope import schemas
from rigscope.operators import sequence
from rigscope.sources import topic
from rigscope.streaming import archive as stream_archive
from rigscope.streaming import live, runner, segment

EPOCH = dt.datetime(1970, 1, 1)


def _records(spark, rows, start_offset=0):
    """Topic records (made up for the test) stamped with their sample time."""
    out = []
    for i, (time, cycle) in enumerate(rows):
        line = f"{time:f}:{cycle}:0:1:0.5,0.5,1.0"
        out.append(("vibration", 0, start_offset + i, EPOCH + dt.timedelta(seconds=time),
                    b"rig01", line.encode()))
    return spark.createDataFrame(out, schemas.TOPIC_RECORDS)


BATCHES = [
    [(101, 1), (101.125, 1), (104.75, 2), (105.25, 2), (107, 3), (107.25, 3)],
    [(130, 4)],
    [(131, 5)],
    [(102, 1)],   # late: dropped by the watermark
]


@pytest.fixture()
def work(scratch):
    return tempfile.mkdtemp(prefix="stream-", dir=scratch)


def test_sliding_windows_close_and_drop_late_rows(spark, work):
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    thresholds = spark.createDataFrame([(0, "washers", 0.25)], schemas.THRESHOLDS)
    offset = 0
    for i, batch in enumerate(BATCHES):
        _records(spark, batch, offset).write.parquet(f"{src}/batch={i}")
        offset += len(batch)
        stream = topic.read_topic_stream(spark, "parquet", path=src)
        runner.run_append(live.slow_cycle_alarms(stream, thresholds), out, ckpt)
    rows = spark.read.parquet(out).collect()
    got = sorted((r["cycle"], int((r["window_start"] - EPOCH).total_seconds()),
                  round(r["duration_s"], 6), r["alarm"]) for r in rows)
    assert got == [(1, 95, 0.125, False), (1, 100, 0.125, False), (2, 95, 0.0, False),
                   (2, 100, 0.5, True), (2, 105, 0.0, False), (3, 100, 0.25, False),
                   (3, 105, 0.25, False)]


def test_invalid_newest_record_still_closes_windows(spark, work):
    line = b"1.0:1:0:3:0.1,0.2,0.3"  # made up for the test, as are the broken values
    for name, last in {"tombstone": None, "bad_line": b"#junk#", "not_utf8": b"\xff\xfe"}.items():
        rows = [("vibration", 0, 0, EPOCH + dt.timedelta(seconds=100), b"rig", line),
                ("vibration", 0, 1, EPOCH + dt.timedelta(seconds=200), b"rig", last)]
        src = f"{work}/{name}"
        spark.createDataFrame(rows, schemas.TOPIC_RECORDS).write.parquet(f"{src}/in")
        for job, windows in (("windowed_cycles", 2), ("sampling_rate", 1)):
            stream = topic.read_topic_stream(spark, "parquet", path=f"{src}/in")
            runner.run_append(getattr(live, job)(stream), f"{src}/{job}", f"{src}/{job}-checkpoint")
            assert spark.read.parquet(f"{src}/{job}").count() == windows, (name, job)


def test_alarms_go_to_any_sink_with_options_and_handle(spark, work):
    rows = [("vibration", 0, i, EPOCH + dt.timedelta(seconds=100 * (i + 1)), b"rig", b"1.0:1:0:3:0.1,0.2,0.3") for i in range(2)]
    spark.createDataFrame(rows, schemas.TOPIC_RECORDS).write.parquet(f"{work}/in")
    thresholds = spark.createDataFrame([(0, "washers", 0.25)], schemas.THRESHOLDS)
    alarms = live.slow_cycle_alarms(topic.read_topic_stream(spark, "parquet", path=f"{work}/in"), thresholds)
    query = runner.start_append(alarms, f"{work}/checkpoint", "json", {"path": f"{work}/out", "compression": "gzip"}, interval="1 second")
    query.processAllAvailable()
    query.stop()
    assert spark.read.json(f"{work}/out").count() == 2


def test_live_segmentation_equals_whole_labelling(spark, work):
    xs = [(-1.0) ** (i // 3) * (i % 5) for i in range(200)]
    rows = [("cap", i, i / 100.0, x, 0.0, 1.0) for i, x in enumerate(xs)]
    rows += [("cap2", i, i / 100.0, -x, 0.0, 1.0) for i, x in enumerate(xs[:90])]
    whole = spark.createDataFrame(rows, schemas.RAW_READINGS)
    want = {(r["capture"], r["seq"]): (r["edge"], r["cycle"])
            for r in sequence.segment(whole).collect()}
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    cuts = [0, 37, 38, 120, 200]
    for i in range(len(cuts) - 1):
        part = whole.where((F.col("seq") >= cuts[i]) & (F.col("seq") < cuts[i + 1]))
        if i == 2:
            part = part.unionByName(whole.where("seq = 10"))   # a re-sent old reading
        part.write.parquet(f"{src}/batch={i}")
        stream = spark.readStream.schema(schemas.RAW_READINGS).parquet(src)
        runner.run_append(segment.segment_stream(stream), out, ckpt)
    got = {(r["capture"], r["seq"]): (r["edge"], r["cycle"]) for r in spark.read.parquet(out).collect()}
    assert got == want
    runs = spark.read.parquet(out).where("cycle >= 500").count()
    assert runs == 0


def test_stream_to_archive_is_exactly_once(spark, work):
    src, root = f"{work}/src", f"{work}/archive"
    good = _records(spark, [(10.0, 1), (10.5, 1)])
    bad = spark.createDataFrame(
        [("vibration", 1, 0, EPOCH, None, None),                    # tombstone
         ("vibration", 1, 1, EPOCH, b"k", b"\xff\xfe:1:2"),         # not UTF-8
         ("vibration", 1, 2, EPOCH, b"k", b"1:2:3\n")],             # truncated line
        schemas.TOPIC_RECORDS)
    good.write.parquet(f"{src}/batch=0")
    for _ in range(2):   # the second run finds nothing new after the restart
        stream = topic.read_topic_stream(spark, "parquet", path=src)
        runner.run_batches(stream, stream_archive.epoch_writer(root), f"{root}/ckpt", "append")
    bad.write.parquet(f"{src}/batch=1")
    stream = topic.read_topic_stream(spark, "parquet", path=src)
    runner.run_batches(stream, stream_archive.epoch_writer(root), f"{root}/ckpt", "append")
    ledger = spark.read.parquet(f"{root}/ledger").collect()
    assert sorted((r["partition"], r["offset"]) for r in ledger) == [(0, 0), (0, 1)]
    text = spark.read.text(f"{root}/archive").collect()
    assert len(text) == 2 and {r["conf"] for r in text} == {0}
    skipped = spark.read.parquet(f"{root}/skipped").agg(F.sum("n_skipped")).first()[0]
    assert skipped == 3


def test_cycle_extents_update_mode(spark, work):
    src, ckpt, changes = f"{work}/src", f"{work}/ckpt", f"{work}/changes"
    first = _records(spark, [(10.0, 1), (10.25, 1)])
    second = _records(spark, [(10.75, 1), (11.0, 2)], start_offset=2)
    for i, batch in enumerate([first, second]):
        batch.write.parquet(f"{src}/batch={i}")
        stream = topic.read_topic_stream(spark, "parquet", path=src)
        runner.run_batches(live.cycle_extents(stream), runner.changelog_writer(changes), ckpt)
    got = {r["cycle"]: (r["n"], r["duration"]) for r in
           runner.latest_per_key(spark, changes, ["device", "conf", "run", "cycle"]).collect()}
    assert got == {1: (3, 0.75), 2: (1, 0.0)}


def test_refit_touches_only_changed_configurations(spark, work):
    from rigscope.sources import archive as archive_io
    from rigscope.streaming import refit

    def batch(conf, cycles_, offset):
        out = []
        for i, (cyc, t0, dur) in enumerate(cycles_):
            for j, t in enumerate((t0, t0 + dur)):
                line = f"{t:f}:{cyc}:{conf}:1:0.5,0.5,1.0"
                out.append(("vibration", 0, offset + 2 * i + j, EPOCH + dt.timedelta(seconds=t),
                            b"rig01", line.encode()))
        return spark.createDataFrame(out, schemas.TOPIC_RECORDS)

    src, root = f"{work}/src", f"{work}/refit"
    thresholds = spark.createDataFrame([(0, "washers", 0.2), (1, "gears", 0.3)], schemas.THRESHOLDS)
    handle = refit.refit_writer(spark, root, thresholds)
    first = batch(0, [(1, 10.0, 0.1), (2, 11.0, 0.2), (3, 12.0, 0.3)], 0).unionByName(
        batch(1, [(1, 20.0, 0.5)], 100))
    second = batch(1, [(2, 30.0, 0.7), (1, 20.5, 0.0)], 200)   # extends cycle 1 of conf 1
    for i, b in enumerate([first, second]):
        b.write.parquet(f"{src}/batch={i}")
        stream = topic.read_topic_stream(spark, "parquet", path=src)
        runner.run_batches(live.cycle_extents(stream), handle, f"{root}/ckpt", "update")
    got = {r["conf"]: r for r in
           spark.read.parquet(archive_io.latest_version(spark, f"{root}/thresholds")).collect()}
    import numpy as np
    assert got[0]["q99"] == pytest.approx(float(np.quantile([0.1, 0.2, 0.3], 0.99)))
    assert got[0]["epoch"] == 1 and got[0]["n_cycles"] == 3
    assert got[1]["q99"] == pytest.approx(float(np.quantile([0.5, 0.7], 0.99)))
    assert got[1]["n_cycles"] == 2 and got[1]["name"] == "gears"


def test_alarm_job_swaps_in_newest_thresholds(spark, work):
    from rigscope.sources import archive as archive_io
    from rigscope.streaming import refit

    src, root, out = f"{work}/src", f"{work}/th", f"{work}/alarms"
    fallback = spark.createDataFrame([(0, "washers", 1.0)], schemas.THRESHOLDS)
    handle = refit.alarm_writer(spark, root, fallback, out)
    batches = [[(101, 1), (101.5, 1)], [(130, 2), (130.5, 2)], [(160, 3)]]
    offset = 0
    for i, b in enumerate(batches):
        if i == 2:   # a refit publishes a tighter threshold after cycle 1 was scored
            archive_io.publish_version(
                spark.createDataFrame([(0, 0.25)], "conf long, q99 double"), root)
        _records(spark, b, offset).write.parquet(f"{src}/batch={i}")
        offset += len(b)
        stream = topic.read_topic_stream(spark, "parquet", path=src)
        runner.run_batches(live.windowed_cycles(stream), handle, f"{work}/ckpt", "append")
    rows = spark.read.parquet(out).collect()
    by_cycle = {}
    for r in rows:
        by_cycle.setdefault(r["cycle"], set()).add((r["q99"], r["alarm"]))
    assert by_cycle[1] == {(1.0, False)}
    assert by_cycle[2] == {(0.25, True)}
