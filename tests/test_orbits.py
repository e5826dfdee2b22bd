"""Ellipses, waveforms and frequency tracks against plain NumPy; the samples are made up for the tests."""

import numpy as np
import pytest
from rigscope.operators import sequence, spectral
from rigscope.operators.cycles import in_band

SAMPLES = "conf long, run long, cycle long, path string, line_no long, time double, x double, y double, z double"


def plain_ellipse(x, y):
    """The conic of least squares under 4AC - B^2 = 1 as one eigenproblem of six unknowns."""
    design = np.stack([x * x, x * y, y * y, x, y, np.ones_like(x)], axis=1)
    constraint = np.zeros((6, 6))
    constraint[0, 2] = constraint[2, 0] = 2
    constraint[1, 1] = -1
    values, vectors = np.linalg.eig(np.linalg.solve(design.T @ design, constraint))
    a, b, c, d, e, f = np.real(vectors[:, np.argmax(np.real(values))])
    form = np.array([[a, b / 2], [b / 2, c]])
    centre = np.linalg.solve(2 * form, [-d, -e])
    level = centre @ form @ centre - f
    return [*centre, *sorted(np.sqrt(level / np.linalg.eigvalsh(form)), reverse=True)]


@pytest.fixture(scope="module")
def cycles():
    """Noisy orbits, the last of them points on a line, five points, and points without number."""
    rng = np.random.default_rng(3)
    found = {}
    for k in range(6):
        turn = np.linspace(0, 6, 60 + 10 * k)
        x, y = 3 * np.cos(turn) + rng.normal(0, 0.05, len(turn)), np.sin(turn + k / 4) + rng.normal(0, 0.05, len(turn)) - 7
        found[k] = (x, y)
    found[6] = (np.arange(20.0), 2 * np.arange(20.0))
    found[7] = (np.array([0, 1, 1, 0, 2.0] * 3), np.array([0, 0, 1, 1, 3.0] * 3))
    found[8] = (np.full(9, np.nan), np.arange(9.0))
    return found


def as_table(spark, cycles, shift=0.0, swap=False):
    rows = [(1, 1, k, "a", 1000 * k + i, i / 100, *map(float, ((y, x) if swap else (x + shift, y))), 0.5)
            for k, (xs, ys) in cycles.items() for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows + rows[:50], SAMPLES)  # some lines are listed twice


def test_ridge_follows_a_changing_tone(spark):
    n, capture = 9000, "made up"
    phase = 2 * np.pi * np.cumsum(np.linspace(5, 9, n)) / 100
    rows = [(capture, i + i // 4000, 0.001 * i, float(np.sin(p))) for i, p in enumerate(phase)]
    readings = spark.createDataFrame(rows + rows[:100], "capture string, seq long, time double, x double")
    track = sorted(spectral.ridge(sequence.positions(readings, ["capture"], "seq", 1000), ["capture"], frames_per_task=4).collect(), key=lambda r: r.frame)
    assert [r.frame for r in track] == list(range(19))
    # A frame's middle lies at the reading that its number tells.
    assert all(abs(r.freq - (5 + 4 * 500 * r.frame / n)) < 0.1 for r in track[2:-2])
    peaks = spectral.ridge(sequence.positions(readings, ["capture"], "seq"), ["capture"], around=0).collect()
    peaks = [r.freq for r in sorted(peaks, key=lambda r: r.frame)]
    assert np.allclose([r.freq for r in track], [np.median(peaks[max(0, k - 2):k + 3]) for k in range(19)])
    steps = sorted(r.step for r in sequence.time_steps(readings, block_size=700).collect())
    assert len(steps) == n - 1 and np.allclose(steps, 0.001)
