"""Ad-hoc SQL through the registered views agrees with the DataFrame
operators; small helpers behave as documented."""

from __future__ import annotations

import os


from rigscope.operators import baseline, logs, profile
from rigscope.sources import tables
from rigscope.sources.views import register_views

from conftest import data_root


def test_key_ranges_agree_with_sql(spark):
    folder = os.path.join(data_root(), "odd")
    samples = logs.parse_samples(tables.log_lines(spark, folder))
    register_views(samples, tables.conf_names(spark, folder))
    via_sql = spark.sql("SELECT min(run), max(run), min(cycle), max(cycle) FROM logs").first()
    via_df = profile.key_ranges(samples).first()
    assert tuple(via_sql) == tuple(via_df)
    by_name = spark.sql("SELECT names.name, count(1) AS cnt FROM logs, names "
                        "WHERE logs.conf = names.conf GROUP BY names.name").collect()
    assert sorted(map(tuple, by_name)) == sorted(
        map(tuple, profile.count_by_name(samples, tables.conf_names(spark, folder)).collect()))


def test_helpers(spark):
    df = spark.createDataFrame([(c, r) for c in (0, 1, 2) for r in range(5)], "conf long, run long")
    assert profile.select_key(df, "conf", 1).count() == 5
    names = spark.createDataFrame([(0, "a"), (0, "b"), (2, "c")], "conf long, name string")
    assert profile.join_names(df, names).count() == 15
    top = profile.preview(df, 3, order=["run", "conf"]).collect()
    assert [(r["conf"], r["run"]) for r in top] == [(0, 0), (1, 0), (2, 0)]


def test_score_only_alarms_and_float_parity(spark):
    durs = spark.createDataFrame([(0, 1, 1, 0.1), (0, 1, 2, 0.3), (5, 1, 1, 9.0)],
                                 "conf long, run long, cycle long, duration double")
    base = spark.createDataFrame([(0, 0.25)], "conf long, q99 double")
    assert baseline.score(durs, base).count() == 2
    assert [r["cycle"] for r in baseline.score(durs, base, only_alarms=True).collect()] == [2]
    lines = spark.createDataFrame([("p", 0, "355174.825426:1:0:1:0.1,0.2,0.3")],
                                  "path string, line_no long, value string")
    f = logs.parse_samples(lines, real_type="float")
    assert dict(f.dtypes)["time"] == "float" and dict(f.dtypes)["cycle"] == "bigint"


def test_command_line_lists_every_job():
    from rigscope.__main__ import jobs
    names = set(jobs())
    assert {"archive_to_baseline", "segment_cycles", "live_slow_cycle_alarms"} <= names
    assert len(names) >= 61
