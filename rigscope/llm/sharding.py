"""Deal documents into shards by jump consistent hashing.

The shard follows from the key and the number of shards alone: no table of
shards is kept, and when one more is appended, only the rows that it takes move
(Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm").
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigscope.llm.tables import numbered


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key."""
    state, shard, jump = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    while (moving := jump < shards).any():
        shard = np.where(moving, jump, shard)
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        step = (2.0 ** 31) / ((state >> np.uint64(33)).astype(np.float64) + 1.0)
        jump = np.where(moving, ((shard + 1) * step).astype(np.int64), jump)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def deal(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (its place there, from 0 without gaps) and
    ``grown_shard`` (where it would lie with one shard more).

    Repeated rows of a ``doc_id`` go to one shard, each with its own slot.
    Columns of ``docs`` with these names are replaced.
    """
    placed = docs.drop("slot").withColumns({
        "shard": shard_of(F.col("doc_id"), shards), "grown_shard": shard_of(F.col("doc_id"), shards + 1)})
    return numbered(placed, "shard", "doc_id", "slot")
