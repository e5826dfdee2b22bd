"""Operators over the log archive: parsing, cleaning, validation, listing and
file-level quality reports, plus reprinting and run rebasing.

The archive is a table of text lines ``(path, line_no, value)``.  All parsing
is done with built-in expressions, so the scan, split and casts are fused into
one codegen stage and nothing is sent to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.functions import parsing
from rigscope.functions.formatting import with_log_line

SAMPLE_FIELDS = parsing.SAMPLE_FIELDS
LINE_KEYS = ("path", "line_no")

_N_FIELDS = "_n_fields"


def _with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines plus the field count and the seven typed fields (value dropped)."""
    keep = [c for c in lines.columns if c != value]
    return parsing.parse_lines(lines, F.col(value), keep, _N_FIELDS)


def parse_samples(lines: DataFrame, value: str = "value", real_type: str = "double") -> DataFrame:
    """Parse every line by position; bad or missing fields become NULL.

    One row per input row.  The line is split on every ':' and ','; fields
    beyond the seventh are ignored.  ``real_type='float'`` narrows the reals
    to 32 bits for parity with tables stored that way; note that a 32-bit time
    cannot resolve a cycle once the clock passes a few hours.
    """
    out = parsing.parse_fields(lines, F.col(value), [c for c in lines.columns if c != value])
    if real_type != "double":
        out = out.select(*[F.col(c).cast(real_type).alias(c) if c in parsing.REAL_FIELDS
                           else F.col(c) for c in out.columns])
    return out


def clean_logs(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep only lines with exactly seven fields that all parse.

    NaN and infinite reals are valid; repeated rows are kept.
    """
    parsed = _with_fields(lines, value)
    return parsed.where(parsing.is_complete(F.col(_N_FIELDS))).drop(_N_FIELDS)


def line_validity(lines: DataFrame, value: str = "value") -> DataFrame:
    """The input lines with a boolean ``valid`` (what :func:`clean_logs` keeps)
    and ``n_fields``; the value is kept."""
    parsed = parsing.parse_lines(lines, F.col(value), list(lines.columns), "n_fields")
    valid = parsing.is_complete(F.col("n_fields"))
    return parsed.select(*lines.columns, valid.alias("valid"), "n_fields")


def count_lines(lines: DataFrame) -> DataFrame:
    """Number of raw lines, valid or not."""
    return lines.agg(F.count(F.lit(1)).alias("cnt"))


def validate_logs(lines: DataFrame) -> DataFrame:
    """One row ``cnt`` when every line is valid; otherwise the job fails with
    an error naming the path and line number of a bad line.

    The check feeds the aggregate itself, so column pruning cannot drop it and
    it runs over every row.
    """
    checked = line_validity(lines)
    ok = F.when(F.col("valid"), F.lit(1)).otherwise(
        F.raise_error(F.concat(
            F.lit("invalid log line at "), F.coalesce(F.col("path"), F.lit("<null>")),
            F.lit(":"), F.coalesce(F.col("line_no").cast("string"), F.lit("<null>")))))
    return checked.agg(F.count(ok).cast("bigint").alias("cnt"))


def dedupe_listing(lines: DataFrame) -> DataFrame:
    """Drop rows repeated because a file was listed twice: rows equal in
    (path, line_no) are one line.  Equal text at another line_no is data."""
    return lines.dropDuplicates(list(LINE_KEYS))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every distinct (path, line_no) whose line does not parse, with its
    field count and length, for inspection.  Only these lines are shuffled."""
    invalid = line_validity(lines).where(~F.col("valid"))
    return dedupe_listing(invalid).select(
        "path", "line_no", "value",
        F.col("n_fields").cast("int").alias("n_fields"),
        F.char_length("value").cast("int").alias("length"),
    )


def folder_conf(path: F.Column) -> F.Column:
    """The integer between 'configs/' and the next '/', NULL otherwise."""
    seg = F.regexp_extract(path, r"configs/([^/]*)/", 1)
    has = path.rlike(r"configs/[^/]*/")
    return F.when(has, parsing.parse_integer(seg))


def batch_number(path: F.Column) -> F.Column:
    """The two digits after 'batch_', NULL otherwise."""
    has = path.rlike(r"batch_[0-9]{2}")
    return F.when(has, F.regexp_extract(path, r"batch_([0-9]{2})", 1).cast("int"))


def list_files(lines: DataFrame) -> DataFrame:
    """One row per archive file with its configuration folder, batch number,
    distinct line count and how many rows it has in the listing."""
    per_line = lines.groupBy("path", "line_no").agg(F.count(F.lit(1)).alias("_rows"))
    per_file = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_rows").alias("n_listed"))
    return per_file.select(
        "path",
        folder_conf(F.col("path")).alias("folder_conf"),
        batch_number(F.col("path")).alias("batch"),
        "n_lines",
        F.col("n_listed").cast("bigint").alias("n_listed"),
    )


def file_quality(lines: DataFrame) -> DataFrame:
    """Per file: distinct lines, how many are valid or invalid, the first
    invalid line, rows repeated by double listing and the longest line."""
    per_line = (line_validity(lines)
                .groupBy("path", "line_no")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.min("valid").alias("valid"),
                     F.max(F.char_length("value")).alias("_len")))
    per_file = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"),
        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("first_invalid"),
        F.sum("_rows").alias("_rows"),
        F.max("_len").alias("max_length"),
    )
    return per_file.select(
        "path", "n_lines",
        (F.col("n_lines") - F.col("n_invalid")).alias("n_valid"),
        "n_invalid", "first_invalid",
        (F.col("_rows") - F.col("n_lines")).cast("bigint").alias("n_repeated_rows"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def path_conf_mismatch(lines: DataFrame) -> DataFrame:
    """Files whose folder configuration differs from the configuration written
    in their valid lines (counted once per (path, line_no))."""
    valid = clean_logs(lines).groupBy("path", "line_no").agg(F.first("conf").alias("conf"))
    fc = folder_conf(F.col("path"))
    per_file = valid.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count(F.when(fc.isNull() | (F.col("conf") != fc), 1)).alias("n_other_conf"),
        F.array_sort(F.collect_set("conf")).alias("confs"),
    )
    return per_file.select("path", folder_conf(F.col("path")).alias("folder_conf"),
                           "n_valid", "n_other_conf", "confs")


def format_samples(samples: DataFrame, keep: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Turn sample rows back into log lines in the rig's text format."""
    return with_log_line(samples, "value", keep=tuple(keep))


def rebase_runs(samples: DataFrame, n: int = 4, stride: int = 255,
                batch_col: str = "batch") -> DataFrame:
    """Copy every sample into batches 0..n-1, shifting run ids by
    ``stride`` per batch.  A wider stride avoids collisions when a log spans
    more than ``stride`` runs."""
    if n < 1:
        raise ValueError("n must be at least 1")
    out = samples.withColumn(batch_col, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return out.withColumn("run", F.col("run") + F.col(batch_col).cast("bigint") * stride)
