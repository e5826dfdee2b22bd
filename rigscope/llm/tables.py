"""Intermediate tables, sums and numbering that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigscope.workspace import new_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: what follows starts
    from files that outlive a lost executor."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where the optimizer
    copies the expression; elsewhere a lambda would compute it for every element."""
    return F.transform(F.array(value), body)[0]


def batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows as an Arrow batch; ``schema`` reads like ``"doc_id long, text string"``."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
             "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def summed(partials: DataFrame, tasks: int = 8) -> dict[str, np.ndarray]:
    """Sum the vectors (``key string, vector binary`` of float64) of each key.

    Every scan task brings one vector a key; ``tasks`` tasks add those up, so
    the driver receives ``tasks`` vectors a key, however large the corpus is.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in batches:
            for key, vector in zip(part["key"].to_pylist(), part["vector"].to_pylist()):
                sums[key] = sums.get(key, 0.0) + np.frombuffer(vector)
        yield batch("key string, vector binary", [(k, v.tobytes()) for k, v in sums.items()])

    total: dict[str, np.ndarray] = {}
    for key, vector in partials.repartition(tasks).mapInArrow(add, "key string, vector binary").collect():
        total[key] = total.get(key, 0.0) + np.frombuffer(vector)
    return total


def numbered(df: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each value of ``group``.

    A group may hold any share of the rows: it is numbered in blocks by a hash
    of ``key``, each block after those before it. ``group`` must take few
    values, as the table of block sizes (values x shuffle partitions) is broadcast.
    """
    blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64(F.lit(name), F.col(key)), F.lit(blocks)).alias("_block")
    before = (df.groupBy(group, block).agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.partitionBy(group).orderBy("_block")) - F.col("_n"))
              .drop("_n"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(key)) - 1
    return (df.select("*", block).withColumn("_within", within)
            .join(F.broadcast(before), [group, "_block"])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_block", "_before", "_within"))
