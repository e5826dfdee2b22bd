"""Ordered operators over recordings: positions, rising-edge cycle numbering,
slices, sampling rate and gap statistics.

A recording (a *capture*) is ordered by ``seq``.  A window partitioned by the
capture alone would put a whole recording, possibly a third of all rows, into
one task.  Instead the series is cut into blocks of ``block_size`` consecutive
seq values:

* a window partitioned by (capture, block) numbers rows and finds edges inside
  each block;
* a small per-block summary (row count, first and last sign, edge count) gets
  a running total per capture, which is a window over ``n / block_size`` rows;
* the block offsets are joined back, giving exact global positions and cycle
  numbers.

Repeated readings (equal capture and seq) are dropped inside the same window,
so positions and cycle numbers count each reading once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigscope.functions import rig

DEFAULT_BLOCK = 1 << 16


def _block_of(order: str, block_size: int) -> F.Column:
    """Integer block id: ``order div block_size`` (truncating division is
    still non-decreasing in the order, which is all the blocks need)."""
    return F.expr(f"CAST(`{order}` AS BIGINT) div {int(block_size)}")


def time_block(time: str, width: float = 1.0) -> F.Column:
    """Block of a real-valued order key: consecutive ``width``-wide bins.

    NaN sorts after every number in Spark, so NaN and +inf share the last
    block and -inf the first; the block order then agrees with the row order.
    """
    t = F.col(time)
    big = F.lit(2 ** 62)
    return (F.when(F.isnan(t) | (t == float("inf")), big)
            .when(t == float("-inf"), -big)
            .otherwise(F.floor(t / F.lit(width)).cast("bigint")))


def _order_cols(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def _ordered_in_blocks(df: DataFrame, by: Sequence[str], order: str | Sequence[str],
                       block_size: int, block: F.Column | None = None) -> DataFrame:
    """Rows deduplicated on (by, order), with the block id ``_blk``.

    Rows equal in the order key are adjacent within a block, so a lag over the
    block window finds the repeats without another shuffle.
    """
    by = list(by)
    cols = _order_cols(order)
    blk = block if block is not None else _block_of(cols[0], block_size)
    blocked = df.withColumn("_blk", blk)
    w = Window.partitionBy(*by, "_blk").orderBy(*cols)
    key = F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)
    first = blocked.withColumn("_prev_key", F.lag(key).over(w))
    dedup = first.where(F.col("_prev_key").isNull() | (F.col("_prev_key") != key))
    return dedup.drop("_prev_key")


def positions(df: DataFrame, by: Sequence[str], order: str | Sequence[str],
              block_size: int = DEFAULT_BLOCK, idx: str = "idx",
              block: F.Column | None = None) -> DataFrame:
    """Each distinct (by, order) row once, with its 0-based position ``idx``
    in ``order`` within ``by``.  ``block`` overrides the default blocks of
    ``block_size`` consecutive integer order values; it must be non-decreasing
    in the order."""
    by = list(by)
    rows = _ordered_in_blocks(df, by, order, block_size, block)
    w = Window.partitionBy(*by, "_blk").orderBy(*_order_cols(order))
    rows = rows.withColumn("_k", F.row_number().over(w))
    sizes = rows.groupBy(*by, "_blk").agg(F.max("_k").alias("_n"))
    wb = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_blk", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    out = rows.join(offsets, [*by, "_blk"])
    return out.withColumn(idx, (F.col("_off") + F.col("_k") - 1).cast("bigint")) \
              .drop("_blk", "_k", "_off")


def segment(df: DataFrame, by: Sequence[str] = ("capture",), order: str = "seq",
            x: str = "x", block_size: int = DEFAULT_BLOCK,
            with_idx: bool = False) -> DataFrame:
    """Number cycles by rising zero crossings of ``x``, as the rig does.

    A reading is an ``edge`` when x >= 0 (NaN is not) and the previous reading's
    x is not; the first reading is an edge when x >= 0.  ``cycle`` counts the
    edges at or before the reading, so the edge opens the new cycle and readings
    before the first edge have cycle 0.  Gaps in ``order`` are ignored; rows
    repeated on (by, order) count once.
    """
    by = list(by)
    rows = _ordered_in_blocks(df, by, order, block_size)
    w = Window.partitionBy(*by, "_blk").orderBy(order)
    pos = rig.positive(F.col(x))
    rows = (rows.withColumn("_pos", pos)
            .withColumn("_prev", F.lag("_pos").over(w))
            .withColumn("_k", F.row_number().over(w)))
    inner_edge = F.col("_pos") & ~F.coalesce(F.col("_prev"), F.lit(True))
    rows = rows.withColumn("_ein", F.sum(inner_edge.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = rows.groupBy(*by, "_blk").agg(
        F.max("_k").alias("_n"),
        F.min_by("_pos", "_k").alias("_first_pos"),
        F.max_by("_pos", "_k").alias("_last_pos"),
        F.max("_ein").alias("_edges_in"))
    wb = Window.partitionBy(*by).orderBy("_blk")
    summary = summary.withColumn("_prev_last", F.lag("_last_pos").over(wb))
    seam = F.col("_first_pos") & ~F.coalesce(F.col("_prev_last"), F.lit(False))
    summary = summary.withColumn("_seam", seam)
    block_edges = F.col("_edges_in") + F.col("_seam").cast("int")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *by, "_blk", "_seam",
        F.coalesce(F.sum(block_edges).over(before), F.lit(0)).alias("_cyc_off"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_idx_off"))
    out = rows.join(offsets, [*by, "_blk"])
    is_first = F.col("_k") == 1
    edge = F.when(is_first, F.col("_seam")).otherwise(F.col("_pos") & ~F.col("_prev"))
    cycle = F.col("_cyc_off") + F.col("_seam").cast("int") + F.col("_ein")
    out = out.withColumn("edge", edge).withColumn("cycle", cycle.cast("bigint"))
    if with_idx:
        out = out.withColumn("idx", (F.col("_idx_off") + F.col("_k") - 1).cast("bigint"))
    return out.drop("_blk", "_pos", "_prev", "_k", "_ein", "_seam", "_cyc_off", "_idx_off")


def label_runs(segmented: DataFrame, cycles_per_run: int = rig.CYCLES_PER_RUN,
               n_confs: int = rig.N_CONFS, first_run: int = 0) -> DataFrame:
    """Add the rig's run and conf: a new run every ``cycles_per_run`` cycles,
    stepping through ``n_confs`` configurations."""
    c = F.col("cycle")
    return (segmented.withColumn("run", rig.run_of(c, cycles_per_run, first_run))
            .withColumn("conf", rig.conf_of(c, cycles_per_run, n_confs)))


def slice_positions(df: DataFrame, by: Sequence[str], order: str | Sequence[str],
                    start: int, end: int | None, block_size: int = DEFAULT_BLOCK,
                    block: F.Column | None = None) -> DataFrame:
    """Rows whose 0-based position lies in [start, end), with ``idx``.

    Only block sizes are counted over the whole input; the window that numbers
    rows runs only on blocks that overlap the slice.
    """
    by = list(by)
    rows = _ordered_in_blocks(df, by, order, block_size, block)
    sizes = rows.groupBy(*by, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_blk", "_n",
                           F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    keep = F.col("_off") + F.col("_n") > F.lit(start)
    if end is not None:
        keep = keep & (F.col("_off") < F.lit(end))
    offsets = offsets.where(keep).drop("_n")
    picked = rows.join(offsets, [*by, "_blk"])
    w = Window.partitionBy(*by, "_blk").orderBy(*_order_cols(order))
    idx = (F.col("_off") + F.row_number().over(w) - 1).cast("bigint")
    out = picked.withColumn("idx", idx).drop("_blk", "_off")
    cond = F.col("idx") >= start
    if end is not None:
        cond = cond & (F.col("idx") < end)
    return out.where(cond)


def sampling_rate(readings: DataFrame, block: int = 10000, by: str = "capture",
                  order: str = "seq", time: str = "time") -> DataFrame:
    """Readings per second over consecutive blocks of ``block`` readings.

    T_b is the last time in block b; a block is complete when the capture
    reaches seq (b + 1) block - 1.  hz = block / (T_b - T_(b-1)) when block b-1
    holds readings, else NULL (always for block 0, and where the clock stood still).  Max and min are
    idempotent, so repeated readings need no deduplication.
    """
    blk = _block_of(order, block)
    per_block = readings.groupBy(by, blk.alias("block")).agg(
        F.max(time).alias("_t"), F.max(order).alias("_maxseq"))
    wcap = Window.partitionBy(by)
    w = Window.partitionBy(by).orderBy("block")
    out = (per_block.withColumn("_capmax", F.max("_maxseq").over(wcap))
           .withColumn("_prev_block", F.lag("block").over(w))
           .withColumn("_prev_t", F.lag("_t").over(w)))
    complete = F.col("_capmax") >= (F.col("block") + 1) * F.lit(block) - 1
    has_prev = F.col("_prev_block") == F.col("block") - 1
    hz = F.when(has_prev & (F.col("block") >= 1),
                F.try_divide(F.lit(float(block)), F.col("_t") - F.col("_prev_t")))
    return out.where(complete).select(by, "block", hz.alias("hz"))


def reading_gaps(readings: DataFrame, by: str = "capture", order: str = "seq") -> DataFrame:
    """Per recording: rows, distinct readings, lost readings (gaps in seq),
    re-sent readings, NaN readings and time span."""
    per_reading = readings.groupBy(by, order).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.isnan("x")).alias("_nan"),
        F.min("time").alias("_tmin"), F.max("time").alias("_tmax"))
    out = per_reading.groupBy(by).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max(order).alias("max_seq"),
        F.count(F.when(F.col("_nan"), 1)).alias("n_nan"),
        (F.max("_tmax") - F.min("_tmin")).alias("span_s"))
    return out.select(
        by, "n_rows", "n_readings", "max_seq",
        (F.col("max_seq") + 1 - F.col("n_readings")).alias("n_missing"),
        (F.col("n_rows") - F.col("n_readings")).alias("n_resent"),
        "n_nan", "span_s")


def time_steps(df: DataFrame, by: Sequence[str] = ("capture",), order: str = "seq", time: str = "time",
               block_size: int = DEFAULT_BLOCK, block: F.Column | None = None) -> DataFrame:
    """``step``: the time from each reading to the next one in ``order``, gaps ignored,
    repeated readings counted once. ``block`` is that of :func:`positions`."""
    by = list(by)
    rows = _ordered_in_blocks(df, by, order, block_size, block)
    within = Window.partitionBy(*by, "_blk").orderBy(order)
    steps = rows.select(*by, (F.col(time) - F.lag(time).over(within)).alias("step")).where("step is not null")
    # Steps from one block to the next: a row for each block.
    ends = df.groupBy(*by, (_block_of(order, block_size) if block is None else block).alias("_blk")).agg(
        F.min_by(time, order).alias("_first"), F.max_by(time, order).alias("_last"))
    seams = ends.select(*by, (F.col("_first") - F.lag("_last").over(Window.partitionBy(*by).orderBy("_blk"))).alias("step"))
    return steps.unionByName(seams.where("step is not null"))
