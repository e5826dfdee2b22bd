"""Approximate queries against exact counts, stream parsing of undecodable
bytes, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rigscope import schemas
from rigscope.operators import cycles
from rigscope.plans import archive, live, recordings
from rigscope.streaming.live import parse_stream

from conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_approx_cycle_counts_within_bounds(spark, folder):
    got = {r["conf"]: r for r in archive.approx_cycle_counts(spark, folder).collect()}
    clean = archive.clean_logs(spark, folder)
    exact = {r["conf"]: r for r in clean.groupBy("conf").agg(
        F.count("*").alias("n"), F.countDistinct("run", "cycle").alias("c"),
        F.countDistinct("run").alias("r")).collect()}
    assert set(got) == set(exact)
    for conf, e in exact.items():
        g = got[conf]
        assert g["n_rows"] == e["n"]
        for est, true in ((g["cycles"], e["c"]), (g["runs"], e["r"])):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_approx_baseline_rank_bound(spark, folder):
    got = {r["conf"]: r for r in archive.approx_baseline(spark, folder).collect()}
    band = cycles.in_band(archive.cycle_durations(spark, folder)).collect()
    per = {}
    for r in band:
        per.setdefault(r["conf"], []).append(r["duration"])
    assert set(got) == set(per)
    for conf, vals in per.items():
        vals.sort()
        n = len(vals)
        g = got[conf]
        assert g["n_cycles"] == n and g["q99"] in vals
        target = -(-99 * n // 100)
        ranks = [i + 1 for i, v in enumerate(vals) if v == g["q99"]]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_parse_stream_replaces_undecodable_bytes(spark):
    # Topic records made up for the test.
    ts = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = [("vibration", 0, 0, ts, b"rig\xff", b"\xff1.5:2:3:4:0.1,0.2,0.3"),
            ("vibration", 0, 1, ts, None, None),
            ("vibration", 0, 2, ts, b"rig", b"1.5:2:3:4:0.1,0.2,0.3\n")]
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    got = {r["offset"]: r for r in parse_stream(df).collect()}
    assert got[0]["time"] is None and got[0]["cycle"] == 2 and got[0]["device"] == "rig�"
    assert got[1]["device"] is None and got[1]["time"] is None
    assert got[2]["z"] == 0.3 and got[2]["device"] == "rig"


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")


@pytest.mark.parametrize("job", [archive.cycle_durations, archive.count_by_name,
                                 archive.x_histogram, archive.format_samples,
                                 recordings.segment_cycles, recordings.decode_register_dumps,
                                 live.late_record_report, live.dedupe_stream_records])
def test_no_python_workers_outside_spectra(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_parse_reads_only_the_value_column(spark, folder):
    plan = archive.cycle_durations(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan


def test_spectra_use_bounded_pandas_groups(spark, folder):
    plan = recordings.spectrogram(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan and "_chunk" in plan
