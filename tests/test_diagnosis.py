"""Causes of slow cycles, unusual waveforms and harmonics of turns; the samples are made up for the tests."""

import numpy as np

from rigscope.operators import causes, orders

SAMPLES = "conf long, run long, cycle long, path string, line_no long, time double, x double, y double, z double"


def test_causes_of_slow_cycles(spark):
    even = np.linspace(0, 5, 51)
    times = {1: even, 2: np.where(even > 2, even + 3, even), 3: even, 4: np.array([0, 1, 1, 900.0])}
    rows = [(0, 0, cycle, "b" if cycle == 3 and i > 40 else "a", 1000 * cycle + i, float(t), 0.0, 0.0, 0.0)
            for cycle, ts in times.items() for i, t in enumerate(ts)]
    rows.append((0, 0, 1, "a", 99, float("nan"), 0.0, 0.0, 0.0))
    slow = [(0, 0, cycle, float(ts.max()), 4.0 if cycle != 2 else 5.5) for cycle, ts in times.items()]
    got = causes.slow_cycle_causes(spark.createDataFrame(rows + rows[:70], SAMPLES),
                                   spark.createDataFrame(slow, "conf long, run long, cycle long, duration double, q99 double"))
    got = {r.cycle: (r.n_paths, round(r.pause_s, 9), r.cause) for r in got.collect()}
    assert got == {1: (1, 0.0, "slow"), 2: (1, 3.0, "pause"), 3: (2, 0.0, "restart"), 4: (1, 449.0, "slow")}


def test_harmonics_do_not_depend_on_speed(spark):
    phase = np.cumsum(np.linspace(0.001, 0.004, 4000))
    x = np.sin(2 * np.pi * phase) + 0.5 * np.sin(6 * np.pi * phase)

    def track(speed):
        rows = [("made up", 2 * i, float(i / 400 / speed), float(v), float("nan"), 1.0) for i, v in enumerate(x)]
        rows += [("made up", 8000 + i, (10.0 + i) / speed, 1.0, 1.0, 1.0) for i in range(300)]  # then the rig rests
        readings = spark.createDataFrame(rows + rows[:90], "capture string, seq long, time double, x double, y double, z double")
        return {(r.cycle, r.harmonic): r for r in orders.harmonics(readings).collect()}

    slow, fast = track(1.0), track(1.1)
    assert set(slow) == set(fast) and len(slow) % 10 == 0 and len(slow) > 80
    edges = [i for i in range(len(x)) if x[i] >= 0 and (i == 0 or x[i - 1] < 0)]
    for (turn, k), r in slow.items():
        if turn < len(edges):  # the last turn ends where the rest begins
            own = np.arange(edges[turn - 1], edges[turn] + 1)
            place = (own - own[0]) / (own[-1] - own[0])
            assert np.isclose(r.amp_x, 2 * abs(np.trapezoid(x[own] * np.exp(-2j * np.pi * k * place), place)), atol=1e-9)
            assert r.amp_y == 0
        assert np.allclose([fast[r.cycle, k].speed_hz / r.speed_hz, fast[r.cycle, k].amp_x], [1.1, r.amp_x])
