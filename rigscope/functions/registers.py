"""Column expressions that decode the accelerometer's raw register bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-scale accelerometer range in g for the range selector 0, 1, 2, 3.
ACCEL_RANGES_G = (2, 4, 8, 16)
# Temperature register: degrees Celsius = word / 340 + 36.53.
TEMP_DIVISOR = 340.0
TEMP_OFFSET_C = 36.53


def signed16(high: Column, low: Column) -> Column:
    """Big-endian two's-complement 16-bit word from a high and a low byte."""
    w = high * 256 + low
    return F.when(w >= 32768, w - 65536).otherwise(w)


def acceleration_g(high: Column, low: Column, afs_sel: int = 3) -> Column:
    """Acceleration in g for the given full-scale range selector."""
    if afs_sel not in range(len(ACCEL_RANGES_G)):
        raise ValueError(f"afs_sel must be 0-3, got {afs_sel}")
    scale = ACCEL_RANGES_G[afs_sel] / 32768
    return signed16(high, low).cast("double") * F.lit(scale)


def temperature_c(high: Column, low: Column) -> Column:
    """Die temperature in degrees Celsius."""
    return signed16(high, low).cast("double") / F.lit(TEMP_DIVISOR) + F.lit(TEMP_OFFSET_C)
