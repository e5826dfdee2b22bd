"""Column expressions that reproduce the rig's own bookkeeping.

The rig numbers cycles by rising zero crossings of ``x``, starts a new run
every 500 cycles and steps through 18 configurations, one per run.  Each
configuration is a drive ratio and a speed; the motor is driven with a
sinusoidal setpoint per cycle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CYCLES_PER_RUN = 500
# Drive ratios, indexed by conf mod 3.
RATIOS = (0.90, 0.95, 0.98)
# Sine periods in cycles, indexed by conf div 3.
SPEEDS = (2.0, 3.0, 5.0, 7.0, 8.0, 10.0)
N_CONFS = len(RATIOS) * len(SPEEDS)
# Full-scale PWM level of the motor driver.
PWM_FULL_SCALE = 4095


def positive(x: Column) -> Column:
    """The rig's sign test: x >= 0, where NaN and NULL count as not positive."""
    return F.coalesce((x >= 0) & ~F.isnan(x), F.lit(False))


def run_of(cycle: Column, cycles_per_run: int = CYCLES_PER_RUN,
           first_run: int = 0) -> Column:
    """Run id of a cycle: a new run every ``cycles_per_run`` cycles."""
    return F.floor(cycle / F.lit(cycles_per_run)).cast("bigint") + F.lit(first_run)


def conf_of(cycle: Column, cycles_per_run: int = CYCLES_PER_RUN,
            n_confs: int = N_CONFS) -> Column:
    """Configuration of a cycle: advances with each run and wraps."""
    k = F.floor(cycle / F.lit(cycles_per_run)).cast("bigint")
    return F.pmod(k, F.lit(n_confs)).cast("bigint")


def ratio_of(conf: Column) -> Column:
    """Drive ratio of a configuration 0-17, NULL for other values."""
    arr = F.array(*[F.lit(r).cast("double") for r in RATIOS])
    ok = (conf >= 0) & (conf < N_CONFS)
    return F.when(ok, F.get(arr, F.pmod(conf, F.lit(len(RATIOS))).cast("int")))


def speed_of(conf: Column) -> Column:
    """Sine period of a configuration 0-17, NULL for other values."""
    arr = F.array(*[F.lit(s).cast("double") for s in SPEEDS])
    ok = (conf >= 0) & (conf < N_CONFS)
    return F.when(ok, F.get(arr, F.floor(conf / F.lit(len(RATIOS))).cast("int")))


def drive_setpoint(conf: Column, cycle: Column) -> Column:
    """PWM level commanded for a cycle: full scale for cycle 0, else
    trunc(ratio * 4095 + (1 - ratio) * 4095 * sin(cycle / speed))."""
    ratio = ratio_of(conf)
    speed = speed_of(conf)
    base = F.lit(float(PWM_FULL_SCALE))
    level = ratio * base + (F.lit(1.0) - ratio) * base * F.sin(cycle.cast("double") / speed)
    return (F.when(ratio.isNull(), F.lit(None).cast("int"))
            .when(cycle == 0, F.lit(PWM_FULL_SCALE))
            .otherwise(level.cast("int")))
