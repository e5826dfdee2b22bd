"""Vibration at multiples of the rotation speed, turn by turn.

A spectrum over time smears once the speed changes. Here every turn is measured over
its own phase, from 0 to 1, so that resonances and imbalance stay at their harmonic.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigscope.operators.cycles import BAND_HI, BAND_LO, in_band
from rigscope.operators.sequence import segment

CHANNELS = ("x", "y", "z")


def turn_readings(segmented: DataFrame) -> DataFrame:
    """Readings by ``turn``: a rising edge closes one turn and opens the next, so it belongs to both.
    Readings before the first edge belong to none."""
    turns = F.when(F.col("edge"), F.array(F.col("cycle") - 1, F.col("cycle"))).otherwise(F.array("cycle"))
    return segmented.select("capture", "seq", "time", "edge", *[F.nanvl(c, F.lit(0.0)).alias(c) for c in CHANNELS],
                            F.explode(turns).alias("turn")).where("turn > 0")


def harmonics(readings: DataFrame, count: int = 10, lo: float = BAND_LO, hi: float = BAND_HI) -> DataFrame:
    """Amplitude of x, y and z at the first ``count`` multiples of each turn's own speed.

    A turn runs from one rising edge of x to the next and counts when it takes more than ``lo`` and less than ``hi``
    seconds. Amplitudes are Fourier coefficients by the trapezoidal rule over the turn's phase, so uneven sampling does no harm;
    NaN counts as 0. A rig at rest may leave any number of readings without an edge: they are
    dropped by an aggregate before a window brings a turn's readings together.
    """
    staged = turn_readings(segment(readings)).checkpoint(eager=True)
    closed = staged.groupBy("capture", "turn").agg(
        F.min("time").alias("start"), (F.max("time") - F.min("time")).alias("duration"), F.count(F.when(F.col("edge"), 1)).alias("_edges"))
    closed = in_band(closed.where("_edges = 2"), lo, hi).drop("_edges")
    phase = (F.col("time") - F.col("start")) / F.col("duration")
    placed = staged.join(closed, ["capture", "turn"]).withColumn("phase", phase)
    near = Window.partitionBy("capture", "turn").orderBy("seq")
    share = (F.lead("phase", 1, 1.0).over(near) - F.lag("phase", 1, 0.0).over(near)) / 2
    waves = placed.withColumn("_share", share).withColumn("harmonic", F.explode(F.sequence(F.lit(1), F.lit(count))))
    angle = F.col("phase") * F.col("harmonic") * (2 * math.pi)
    waves = waves.withColumns({"_cos": F.cos(angle) * F.col("_share"), "_sin": F.sin(angle) * F.col("_share")})
    return waves.groupBy("capture", F.col("turn").alias("cycle"), "harmonic").agg(
        (1 / F.first("duration")).alias("speed_hz"),
        *[(2 * F.hypot(F.sum(F.col(c) * F.col("_cos")), F.sum(F.col(c) * F.col("_sin")))).alias(f"amp_{c}") for c in CHANNELS])
