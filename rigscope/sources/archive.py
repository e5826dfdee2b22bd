"""The text archive and the tables derived from it.

* :func:`scan_log_text` reads log files (gzip or plain, any layout) into
  ``(path, line_no, value)`` plus any ``key=value`` partition columns.
* :func:`list_archive_files` lists files without reading their contents.
* :func:`write_log_text` writes lines as compressed text partitioned by
  columns, range-partitioned so that a hot configuration is spread over many
  moderate files instead of one huge unsplittable gzip file.
* Samples tables, baselines and versioned threshold tables are Parquet.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigscope import schemas

# Rows per output file when writing text archives.
MAX_LINES_PER_FILE = 2_000_000
# Consecutive positions of one source kept together when clustering writes.
LINES_PER_BLOCK = 1_000_000


def _text_reader(spark: SparkSession, root: str, glob: str | None) -> DataFrame:
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def read_log_values(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """The lines of log text files under ``root`` as ``value`` alone: a plain scan, for
    jobs to which a line's place does not matter. Numbering lines shuffles the whole archive."""
    return _text_reader(spark, root, glob).select("value")


def scan_log_text(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Read log text files under ``root`` as one row per line.

    Returns ``path``, ``line_no`` (0-based position in the file) and ``value``,
    plus partition columns discovered from ``key=value`` folders.  The position
    comes from the file block start and the row id within the task, so it is
    right for unsplittable gzip files and for split plain files alike; lines
    are numbered per split with a running total over splits, so a large file
    is never numbered in a single task.
    """
    from rigscope.operators.sequence import positions
    df = _text_reader(spark, root, glob)
    extra = [c for c in df.columns if c != "value"]
    base = df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_rid"),
        "value", *extra)
    numbered = positions(base, ["path"], ["_blk", "_rid"], idx="line_no", block=F.col("_blk"))
    return numbered.select("path", "line_no", "value", *extra)


def list_archive_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """List files under ``root`` recursively without reading their contents:
    path, length, modification time."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob).load(root))
    return df.select("path", "length", "modificationTime")


def clustered(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
              block: int = LINES_PER_BLOCK) -> DataFrame:
    """Hash-cluster rows on the output partition columns plus blocks of the
    order key, then sort each task's rows by partition and order columns.

    A partition value that holds most of the data spreads over as many tasks
    as it has blocks, and each task writes ordered, contiguous runs of lines.
    Unlike range partitioning this needs no sampling pass, which would run the
    whole upstream plan (parsing, formatting) a second time.
    """
    parts, order = list(partition_by), list(order_by)
    cluster = [F.col(p) for p in parts]
    if order:
        cluster.append(F.col(order[0]))
    if len(order) > 1:
        o = F.col(order[1]).cast("bigint")
        cluster.append(((o - F.pmod(o, F.lit(block))) / F.lit(block)).cast("bigint"))
    out = df.repartition(*cluster) if cluster else df
    return out.sortWithinPartitions(*parts, *order) if parts or order else out


def write_log_text(lines: DataFrame, root: str, partition_by: Sequence[str] = ("conf",),
                   order_by: Sequence[str] = (), compression: str = "gzip",
                   mode: str = "errorifexists",
                   max_lines_per_file: int = MAX_LINES_PER_FILE) -> None:
    """Write ``value`` lines as text under ``root``, partitioned by columns.

    ``order_by`` is (source, position), e.g. (path, line_no) or (capture,
    seq): rows are clustered by partition values, source and blocks of
    positions (see :func:`clustered`), so a hot configuration becomes many
    moderate files, each holding ordered runs of lines.
    """
    parts = list(partition_by)
    out = clustered(lines.select(*parts, *order_by, "value"), parts, order_by)
    (out.select(*parts, "value").write.mode(mode)
     .option("compression", compression)
     .option("maxRecordsPerFile", max_lines_per_file)
     .partitionBy(*parts).text(root))


def write_samples_table(samples: DataFrame, root: str, dedupe_lines: bool = False,
                        block: int = LINES_PER_BLOCK) -> None:
    """Store typed samples as Parquet partitioned by conf; fails if ``root`` exists.

    Rows are clustered once on (conf, path, block of line_no).  With
    ``dedupe_lines``, rows repeated on (path, line_no) -- copies of one line,
    hence with the same conf -- meet in the same task next to each other and
    are dropped by a window in that same partitioning, so the deduplication
    costs no shuffle of its own; the writer's sort by conf is already met.
    """
    o = F.col("line_no")
    df = samples.withColumn("_b", ((o - F.pmod(o, F.lit(block))) / F.lit(block)).cast("bigint"))
    df = df.repartition("conf", "path", "_b")
    w = Window.partitionBy("conf", "path", "_b").orderBy("line_no")
    if dedupe_lines:
        df = (df.withColumn("_prev", F.lag("line_no").over(w))
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no")))
              .drop("_prev"))
    else:
        df = df.sortWithinPartitions("conf", "path", "_b", "line_no")
    df.drop("_b").write.partitionBy("conf").parquet(root)


def read_samples_table(spark: SparkSession, root: str) -> DataFrame:
    """Read a samples table written by :func:`write_samples_table`."""
    df = spark.read.schema(schemas.SAMPLES).parquet(root)
    return df.select("path", "line_no", "time", "cycle", "conf", "run", "x", "y", "z")


def write_baseline(baseline: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write thresholds as a single Parquet file; fails if ``path`` exists
    unless ``overwrite``.  ``repartition(1)`` keeps the fitting stage parallel
    and only moves the final rows into one task."""
    mode = "overwrite" if overwrite else "errorifexists"
    baseline.repartition(1).write.mode(mode).parquet(path)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read a baseline table; q99 is widened to double whatever was stored."""
    df = spark.read.parquet(path)
    return df.select(F.col("conf").cast("bigint").alias("conf"),
                     F.col("name").cast("string").alias("name"),
                     F.col("q99").cast("double").alias("q99"))


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new immutable version folder under ``root`` and
    return its path.

    Versions are named so that they sort by creation time; a version is only
    complete once its ``_SUCCESS`` marker exists, so readers that pick the
    newest complete version see the old table or the new one, never a mix.
    """
    version = f"{root.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.repartition(1).write.mode("errorifexists").parquet(version)
    return version


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest complete version folder under ``root``, or None.

    Lists only the version folders of ``root`` through the Hadoop file system
    of the path (a handful of entries) and keeps those with a ``_SUCCESS``
    marker.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory()),
                   reverse=True)
    for name in names:
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(base, f"{name}/_SUCCESS")):
            return f"{root.rstrip('/')}/{name}"
    return None
