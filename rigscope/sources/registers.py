"""Headerless CSV register dumps, read with a declared 14-column schema.

A dump has no time column: its order is the line order.  The position of a
line is recovered from the file block start and the row id within the task,
so it is right whether or not Spark splits a file; lines are numbered per
split with a running total over splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigscope import schemas


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV dumps under ``path``: path, line_no and the 14 byte columns.

    Short last lines leave their trailing bytes NULL.
    """
    df = (spark.read.schema(schemas.REGISTER_CSV).option("header", "false")
          .option("mode", "PERMISSIVE").csv(path))
    base = df.select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("_blk"),
                     F.monotonically_increasing_id().alias("_rid"),
                     *schemas.REGISTER_COLUMNS)
    from rigscope.operators.sequence import positions
    numbered = positions(base, ["path"], ["_blk", "_rid"], idx="line_no", block=F.col("_blk"))
    return numbered.select("path", "line_no", *schemas.REGISTER_COLUMNS)
