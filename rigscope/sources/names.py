"""Configuration names: a small CSV dimension table with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigscope import schemas


def read_names_csv(spark: SparkSession, path: str) -> DataFrame:
    """Configuration names from a CSV file with a header: conf, name."""
    return spark.read.schema(schemas.CONF_NAMES).option("header", "true").csv(path)
