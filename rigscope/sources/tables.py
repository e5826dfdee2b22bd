"""Parquet tables kept one file (or folder) per table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigscope import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """:func:`table_path` for ``readStream``, which takes a single file only by a pattern.
    The pattern matches a table stored as a folder of files as well."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log archive as one row per text line: path, line_no, value."""
    return spark.read.schema(schemas.LOG_LINES).parquet(table_path(folder, "log_lines"))


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled recordings: capture, seq, time, x, y, z."""
    return spark.read.schema(schemas.RAW_READINGS).parquet(table_path(folder, "raw_readings"))


def long_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Long bench recordings with changing speed, as ``raw_readings``."""
    return spark.read.schema(schemas.RAW_READINGS).parquet(table_path(folder, "long_recordings"))


def register_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Register dumps already loaded as a table: path, line_no and 14 bytes."""
    return spark.read.schema(schemas.REGISTER_DUMPS).parquet(table_path(folder, "register_dumps"))


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the live topic as a batch table."""
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(table_path(folder, "stream_records"))


def conf_names(spark: SparkSession, folder: str) -> DataFrame:
    """Configuration names: conf, name."""
    return spark.read.schema(schemas.CONF_NAMES).parquet(table_path(folder, "conf_names"))


def thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Live slow-cycle thresholds: conf, name, q99 (32-bit float)."""
    return spark.read.schema(schemas.THRESHOLDS).parquet(table_path(folder, "thresholds"))
