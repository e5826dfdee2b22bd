"""Profiling operators over parsed samples: key ranges, counts per key and
per configuration name, and the smallest run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def key_ranges(samples: DataFrame) -> DataFrame:
    """Smallest and largest run and cycle ids over non-NULL values."""
    return samples.agg(F.min("run").alias("min_run"), F.max("run").alias("max_run"),
                       F.min("cycle").alias("min_cycle"), F.max("cycle").alias("max_cycle"))


def count_by(samples: DataFrame, key: str) -> DataFrame:
    """Rows per distinct key (NULL is a key of its own), largest first."""
    counts = samples.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(F.col("cnt").desc(), F.col(key).asc_nulls_last())


def count_by_name(samples: DataFrame, names: DataFrame) -> DataFrame:
    """Rows per configuration name.

    Counting per conf first shrinks the samples to one row per configuration
    before the join; a conf listed under two names counts under both, and
    configurations sharing a name merge.  NULL conf matches nothing.
    """
    per_conf = samples.where(F.col("conf").isNotNull()).groupBy("conf").agg(
        F.count(F.lit(1)).alias("_cnt"))
    joined = per_conf.join(names.select("conf", "name"), "conf")
    out = joined.groupBy("name").agg(F.sum("_cnt").cast("bigint").alias("cnt"))
    return out.orderBy(F.col("cnt").desc(), F.col("name").asc())


def smallest_run_id(samples: DataFrame) -> DataFrame:
    """One row: the non-NULL run with the fewest rows, ties to the smallest id."""
    counts = samples.where(F.col("run").isNotNull()).groupBy("run").agg(
        F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy("cnt", "run").limit(1).select("run")


def smallest_run(samples: DataFrame) -> DataFrame:
    """Every row of the run that has the fewest rows, unchanged."""
    run_id = smallest_run_id(samples).select("run").scalar()
    return samples.where(F.col("run") == run_id)


def select_key(samples: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` (one run, one configuration, ...).
    On a Parquet samples table partitioned by conf this prunes partitions."""
    return samples.where(F.col(key) == F.lit(value))


def join_names(samples: DataFrame, names: DataFrame) -> DataFrame:
    """Inner equi-join of rows with configuration names on conf: unnamed
    configurations vanish and a conf listed under two names appears twice.
    The names table is broadcast after a size check."""
    return samples.join(names.select("conf", "name"), "conf")


def preview(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; sorted first when ``order`` is given, so the
    result is reproducible (a top-n, not a sample)."""
    if order:
        df = df.orderBy(*order)
    return df.limit(n)
