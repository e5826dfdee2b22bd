"""Sources and sinks by round trip through a fresh folder."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rigscope.operators import logs
from rigscope.sources import archive, names, registers
from rigscope.schemas import REGISTER_COLUMNS


@pytest.fixture()
def work(scratch):
    return tempfile.mkdtemp(prefix="io-", dir=scratch)


def test_text_archive_round_trip(spark, work):
    # Samples made up for the test; conf 0 is deliberately the largest group.
    rows = [("p", i, 100.0 + i / 1000, i // 10, 0 if i % 3 else i % 5, 7, 0.5, -0.25, 1.0)
            for i in range(300)]
    samples = spark.createDataFrame(rows, "path string, line_no long, time double, cycle long, "
                                          "conf long, run long, x double, y double, z double")
    lines = logs.format_samples(samples, keep=("conf", "path", "line_no"))
    archive.write_log_text(lines, f"{work}/a", partition_by=("conf",), order_by=("path", "line_no"),
                           max_lines_per_file=50)
    files = [os.path.join(d, f) for d, _, fs in os.walk(f"{work}/a") for f in fs if f.endswith(".gz")]
    assert len(files) > 3
    with gzip.open(files[0], "rt") as fh:
        assert fh.readline().count(":") == 4
    back = archive.scan_log_text(spark, f"{work}/a")
    assert back.count() == 300
    parsed = logs.clean_logs(back.drop("conf"))
    assert parsed.count() == 300
    # Positions restart at 0 in every file and follow the written order.
    firsts = back.where("line_no = 0").count()
    assert firsts == len(files)
    per_file = back.groupBy("path").agg(F.max("line_no").alias("m"), F.count("*").alias("n"))
    assert per_file.where("m + 1 != n").count() == 0


def test_baseline_round_trip_and_no_overwrite(spark, work):
    base = spark.createDataFrame([(0, "washers", 0.19), (17, None, 0.27)], "conf long, name string, q99 double")
    archive.write_baseline(base, f"{work}/b")
    assert len([f for f in os.listdir(f"{work}/b") if f.endswith(".parquet")]) == 1
    assert sorted(archive.read_baseline(spark, f"{work}/b").collect()) == sorted(base.collect())
    with pytest.raises(AnalysisException):
        archive.write_baseline(base, f"{work}/b")
    archive.write_baseline(base.where("conf = 0"), f"{work}/b", overwrite=True)
    assert archive.read_baseline(spark, f"{work}/b").count() == 1


def test_versions(spark, work):
    root = f"{work}/t"
    assert archive.latest_version(spark, root) is None
    df = spark.createDataFrame([(1, 0.5)], "conf long, q99 double")
    v1 = archive.publish_version(df, root)
    v2 = archive.publish_version(df.withColumn("q99", F.lit(0.7)), root)
    assert v1 != v2 and archive.latest_version(spark, root) == v2
    os.makedirs(f"{root}/v9999999999999999-unfinished")
    assert archive.latest_version(spark, root) == v2


def test_register_csv(spark, work):
    os.makedirs(f"{work}/dumps")
    # A register dump made up for the test; its last line is cut short.
    with open(f"{work}/dumps/dump_1.csv", "w") as fh:
        fh.write("\n".join(",".join(str((i * 7 + k) % 256) for k in range(14)) for i in range(5)))
        fh.write("\n8,0,8,0\n")
    df = registers.read_register_csv(spark, f"{work}/dumps")
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == list(range(6))
    assert rows[1][REGISTER_COLUMNS[0]] == 7
    assert rows[5]["accel_yout_l"] == 0 and rows[5]["accel_zout_h"] is None


def test_names_csv(spark, work):
    with open(f"{work}/names.csv", "w") as fh:
        fh.write("conf,name\n0,washers\n1,gears\n")
    df = names.read_names_csv(spark, f"{work}/names.csv")
    assert sorted(tuple(r) for r in df.collect()) == [(0, "washers"), (1, "gears")]


def test_split_plain_text_keeps_line_positions(spark, work):
    os.makedirs(f"{work}/plain")
    # A plain log file made up for the test, large enough to be split.
    with open(f"{work}/plain/big.log", "w") as fh:
        for i in range(20000):
            fh.write(f"{i}.000000:{i}:0:0:0.0,0.0,0.0\n")
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "65536")
    try:
        back = archive.scan_log_text(spark, f"{work}/plain")
        assert back.rdd.getNumPartitions() > 1 or back.count() == 20000
        rows = back.select("line_no", "value").collect()
    finally:
        spark.conf.set(key, old)
    assert len(rows) == 20000
    assert all(r["value"].startswith(f"{r['line_no']}.000000:") for r in rows)


def test_baseline_from_a_gzip_archive_equals_the_table_job(spark, work):
    from rigscope.plans import archive as jobs
    from rigscope.sources import tables

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = f"{work}/gz"
    # Write the table's lines as a gzip archive, one folder per line's conf.
    lines = tables.log_lines(spark, folder)
    clean = logs.clean_logs(lines).select("path", "line_no", "conf")
    text = lines.join(clean, ["path", "line_no"])
    archive.write_log_text(text, root, partition_by=("conf",), order_by=("path", "line_no"))
    names = tables.conf_names(spark, folder)
    got = sorted(jobs.baseline_from_text(spark, root, names).collect())
    want = sorted(jobs.archive_to_baseline(spark, folder).collect())
    assert [(r["conf"], r["name"]) for r in got] == [(r["conf"], r["name"]) for r in want]
    assert [r["q99"] for r in got] == pytest.approx([r["q99"] for r in want], rel=1e-12)


def test_published_messages_keep_seq_order_per_capture(spark, work):
    import pyarrow.parquet as pq
    from rigscope.sources import topic

    # Messages made up for the test: two captures, shuffled input order.
    rows = [(f"cap{c}".encode(), f"line {c}-{s}".encode(), s, f"cap{c}")
            for c in range(2) for s in range(500)]
    df = spark.createDataFrame(rows, "key binary, value binary, seq long, capture string")
    df = df.orderBy(F.rand(7)).repartition(5)
    topic.publish(df, "parquet", {"path": f"{work}/topic"})
    files = [os.path.join(d, f) for d, _, fs in os.walk(f"{work}/topic") for f in fs
             if f.endswith(".parquet")]
    total = 0
    for f in files:
        t = pq.read_table(f).to_pylist()
        total += len(t)
        for cap in {r["capture"] for r in t}:
            seqs = [r["seq"] for r in t if r["capture"] == cap]
            assert seqs == sorted(seqs)
    assert total == 1000


def test_a_long_capture_is_published_by_one_task(spark, work):
    from rigscope.sources import topic

    # Messages made up for the test, with places on both sides of one million.
    df = spark.range(0, 3_000_000, 1000).select(
        F.lit(b"long").alias("key"), F.lit(b"line").alias("value"), F.col("id").alias("seq"), F.lit("long").alias("capture"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        topic.publish(df.orderBy(F.rand(7)), "parquet", {"path": f"{work}/long"})
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    out = spark.read.parquet(f"{work}/long").select("seq", F.input_file_name().alias("file"))
    assert out.count() == 3000 and out.select("file").distinct().count() == 1


def test_listing_reads_no_contents(spark, work):
    os.makedirs(f"{work}/arch/configs/3")
    for i in range(3):
        with gzip.open(f"{work}/arch/configs/3/batch_0{i}_x.log.gz", "wt") as fh:
            fh.write("1.0:1:3:1:0,0,0\n" * (i + 1))
    listed = archive.list_archive_files(spark, f"{work}/arch", "*.log.gz")
    assert listed.count() == 3 and "content" not in listed.columns
