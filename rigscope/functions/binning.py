"""Equal-width histogram binning with NumPy's edge rules.

Edges are ``lo + i * ((hi - lo) / bins)`` computed in doubles, the last edge is
``hi`` itself, bins are half-open and the last bin is closed.  The first guess
``floor((v - lo) / step)`` can be one off next to an edge, so it is corrected
against the edges it is defined by.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edge(lo: Column, hi: Column, bins: int, i: Column) -> Column:
    """Edge ``i`` of ``bins`` equal-width bins over [lo, hi]."""
    step = (hi - lo) / F.lit(float(bins))
    return F.when(i >= bins, hi).otherwise(lo + i.cast("double") * step)


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of ``v`` in 0..bins-1; NULL for NULL or NaN values."""
    step = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((v - lo) / step), F.lit(0)), F.lit(bins - 1)).cast("int")
    below = v < edge(lo, hi, bins, guess)
    above = (guess < bins - 1) & (v >= edge(lo, hi, bins, guess + 1))
    fixed = (F.when(below, guess - 1).when(above, guess + 1).otherwise(guess))
    return F.when(v.isNotNull() & ~F.isnan(v), F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))


def bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Histogram range: a constant column gets lo - 0.5 .. hi + 0.5."""
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))
