"""Line parsing and the three bad-line policies: keep as NULLs, drop, fail."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException

from rigscope.functions import parsing
from rigscope.operators import logs
from rigscope.plans import archive

# Log lines made up for the test, one per parsing rule.
LINES = [
    ("a", 0, "1.5:2:3:4:0.1,0.2,0.3"),
    ("a", 1, "1.5,2,3,4,0.1:0.2:0.3"),          # delimiters swapped
    ("a", 2, "1.5:2:3"),                        # truncated
    ("a", 3, "1.5:a:3:4:0.1,0.2,0.3"),          # non-numeric field
    ("a", 4, "1.5:2:3:4:0.1,0.2,0.3,9"),        # an eighth field
    ("a", 5, ""),                               # empty line
    ("a", 6, " 1.5:2:3:4:0.1,0.2,0.3\r"),       # outer space and CR
    ("a", 7, "nan:2:3:4:NaN,-INF,+inf"),        # special reals
    ("a", 8, "1.5:2.0:3:4:0.1,0.2,0.3"),        # real in an integer field
    ("a", 9, "1.5d:2:3:4:0.1,0.2,0.3"),         # Java type suffix
    ("a", 10, "0x10:2:3:4:0.1,0.2,0.3"),        # hexadecimal
    ("a", 11, "1e3:+2:-3:4:.5,5.,1E-2"),        # exponent, signs, bare points
    ("a", 12, "1.5:99999999999999999999:3:4:0,0,0"),   # integer overflow
    ("a", 13, "\x001.5\x00:2:3:4:0,0,0"),       # NUL bytes around a field
    ("a", 14, "1.5#2#3#4#0.1,0.2,0.3"),         # '#' in place of ':'
    ("a", 15, "1.5: 2 :3:4:0.1, 0.2 ,0.3"),     # spaces inside, no control characters
    ("a", 16, "1.5:\t2\x01:3:4:0.1,0.2,0.3"),   # control characters around a field
    ("a", 17, "1.5:2:3:4:0.1,0.2,\u20030.3"),   # a wide space is not trimmed
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "path string, line_no bigint, value string")


def _rows(df):
    return {r["line_no"]: r for r in df.collect()}


def test_parse_keeps_every_row(lines):
    rows = _rows(logs.parse_samples(lines))
    assert len(rows) == len(LINES)
    assert rows[0]["time"] == 1.5 and rows[0]["z"] == 0.3
    assert rows[1]["x"] == 0.1 and rows[1]["run"] == 4
    assert rows[2]["conf"] == 3 and rows[2]["run"] is None and rows[2]["z"] is None
    assert rows[3]["cycle"] is None and rows[3]["conf"] == 3
    assert rows[4]["z"] == 0.3
    assert all(rows[5][c] is None for c in ("time", "cycle", "x"))
    assert rows[6]["time"] == 1.5 and rows[6]["z"] == 0.3
    assert math.isnan(rows[7]["time"]) and math.isnan(rows[7]["x"])
    assert rows[7]["y"] == -math.inf and rows[7]["z"] == math.inf
    assert rows[8]["cycle"] is None
    assert rows[9]["time"] is None and rows[10]["time"] is None
    assert (rows[11]["time"], rows[11]["cycle"], rows[11]["conf"]) == (1000.0, 2, -3)
    assert (rows[11]["x"], rows[11]["y"], rows[11]["z"]) == (0.5, 5.0, 0.01)
    assert rows[12]["cycle"] is None
    assert rows[13]["time"] == 1.5
    assert rows[14]["time"] is None
    assert rows[15]["cycle"] == 2 and rows[15]["y"] == 0.2
    assert rows[16]["cycle"] == 2
    assert rows[17]["z"] is None


def test_clean_keeps_only_complete_lines(lines):
    kept = sorted(r["line_no"] for r in logs.clean_logs(lines).collect())
    assert kept == [0, 1, 6, 7, 11, 13, 15, 16]


def test_validate_counts_clean_input(lines):
    good = lines.where("line_no in (0, 1, 6, 7)")
    assert logs.validate_logs(good).collect()[0]["cnt"] == 4


def test_validate_fails_naming_a_bad_line(lines):
    with pytest.raises(PySparkException) as err:
        logs.validate_logs(lines).collect()
    assert "invalid log line at a:" in str(err.value)


def test_quarantine_reports_fields_and_length(lines):
    rows = _rows(logs.quarantine(lines.unionByName(lines)))
    assert sorted(rows) == [2, 3, 4, 5, 8, 9, 10, 12, 14, 17]
    assert rows[5]["n_fields"] == 1 and rows[5]["length"] == 0
    assert rows[4]["n_fields"] == 8
    assert rows[14]["n_fields"] == 3


def test_list_files_and_folder_conf(spark):
    # Archive paths made up for the test.
    df = spark.createDataFrame(
        [("archive/configs/7/batch_03_x.log.gz", 0, "l"), ("archive/configs/7/batch_03_x.log.gz", 0, "l"),
         ("archive/configs/7/batch_03_x.log.gz", 1, "l"), ("archive/configs/ab/batch_x.log.gz", 0, "l"),
         ("other.log", 0, "l")], "path string, line_no bigint, value string")
    rows = {r["path"]: r for r in logs.list_files(df).collect()}
    a = rows["archive/configs/7/batch_03_x.log.gz"]
    assert (a["folder_conf"], a["batch"], a["n_lines"], a["n_listed"]) == (7, 3, 2, 3)
    b = rows["archive/configs/ab/batch_x.log.gz"]
    assert b["folder_conf"] is None and b["batch"] is None
    assert rows["other.log"]["folder_conf"] is None


def test_delete_character_is_no_blank(spark):
    df = spark.createDataFrame([("2\x7f",), ("\x7f2",), ("2",)], "v string")
    assert [r[0] for r in df.select(parsing.parse_integer(df["v"])).collect()] == [None, None, 2]


def test_only_used_fields_are_parsed(spark):
    lines = spark.createDataFrame(LINES, "path string, line_no long, value string")
    plan = logs.parse_samples(lines).groupBy("conf").count()._jdf.queryExecution().optimizedPlan().toString()
    assert "_t2" in plan
    assert not any(f"_t{i}" in plan for i in (0, 1, 3, 4, 5, 6))


def test_a_given_target_is_never_overwritten(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "path string, line_no long, value string")
    lines.write.parquet(f"{tmp_path}/log_lines.parquet")
    archive.quarantine_invalid_lines(spark, str(tmp_path), f"{tmp_path}/bad")
    with pytest.raises(PySparkException):
        archive.quarantine_invalid_lines(spark, str(tmp_path), f"{tmp_path}/bad")
