"""The rig's run, configuration and drive-setpoint bookkeeping, run
rebasing and the fitting band."""

from __future__ import annotations

from pyspark.sql import functions as F

from rigscope.functions import rig
from rigscope.operators import cycles, logs


def test_runs_and_configurations(spark):
    df = spark.createDataFrame([(c,) for c in (0, 499, 500, 8999, 9000)], "cycle long")
    got = df.select(rig.run_of(F.col("cycle")).alias("run"),
                    rig.conf_of(F.col("cycle")).alias("conf")).collect()
    assert [(r["run"], r["conf"]) for r in got] == [(0, 0), (0, 0), (1, 1), (17, 17), (18, 0)]


def test_drive_setpoints(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (0, 499), (1, 500), (17, 8999), (18, 3), (None, 3)],
                               "conf long, cycle long")
    got = [r[0] for r in df.select(rig.drive_setpoint(F.col("conf"), F.col("cycle"))).collect()]
    assert got == [4095, 3881, 3289, 3691, 4093, None, None]
    ratio = [r[0] for r in df.select(rig.ratio_of(F.col("conf"))).collect()]
    assert ratio[:5] == [0.90, 0.90, 0.90, 0.95, 0.98] and ratio[5] is None


def test_rebase_runs(spark):
    df = spark.createDataFrame([("p", 0, 1.0, 5, 0, 216, 0.0, 0.0, 0.0)],
                               "path string, line_no long, time double, cycle long, conf long, "
                               "run long, x double, y double, z double")
    got = {r["batch"]: r["run"] for r in logs.rebase_runs(df, n=8).collect()}
    assert got[7] == 2001 and got[0] == 216 and len(got) == 8


def test_band_is_strict(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 0.05, 0.051, 99.9, 100.0)], "duration double")
    assert sorted(r[0] for r in cycles.in_band(df).collect()) == [0.051, 99.9]
