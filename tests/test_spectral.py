"""Spectrogram against its definition computed directly with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rigscope.operators import spectral


def _direct(x: np.ndarray, nperseg: int, fs: float):
    hop = nperseg // 2
    n = len(x)
    padded = np.zeros(n + 2 * hop + nperseg)
    padded[hop:hop + n] = np.where(np.isnan(x), 0.0, x)
    win = spectral.hann(nperseg)
    frames = math.ceil(n / hop) + 1
    m = np.arange(nperseg)
    out = {}
    for f in range(frames):
        seg = padded[f * hop:f * hop + nperseg] * win
        for k in range(nperseg // 2 + 1):
            out[(f, k)] = abs(np.sum(seg * np.exp(-2j * np.pi * k * m / nperseg))) / win.sum()
    return out


def test_sine_fixture(spark):
    n = 20000
    x = 2 * np.sin(2 * np.pi * 0.7 * np.arange(n) / 100)
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(x)],
                               "capture string, idx long, x double")
    rows = spectral.spectrogram(df, ["capture"]).collect()
    assert len(rows) == 41 * 501
    frame20 = {r["bin"]: r["magnitude"] for r in rows if r["frame"] == 20}
    assert [round(frame20[k], 6) for k in (6, 7, 8)] == [0.5, 1.0, 0.5]
    r = next(r for r in rows if r["frame"] == 20 and r["bin"] == 7)
    assert r["t"] == 100.0 and r["freq"] == pytest.approx(0.7)
    dom = {r["frame"]: r for r in spectral.dominant_frequency(df, ["capture"]).collect()}
    assert dom[20]["bin"] == 7 and dom[20]["freq"] == pytest.approx(0.7)


@pytest.mark.parametrize("n", [1, 7, 16, 33])
def test_matches_direct_dft(spark, n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n)
    x[n // 2] = np.nan
    df = spark.createDataFrame([("c", i, float(v)) for i, v in enumerate(x)],
                               "capture string, idx long, x double")
    got = {(r["frame"], r["bin"]): r["magnitude"]
           for r in spectral.spectrogram(df, ["capture"], nperseg=8, frames_per_task=2).collect()}
    want = _direct(x, 8, 100.0)
    assert set(got) == set(want)
    for key, v in want.items():
        assert got[key] == pytest.approx(v, abs=1e-9)


def test_max_freq_limits_bins(spark):
    df = spark.createDataFrame([("c", i, float(i % 7)) for i in range(3000)],
                               "capture string, idx long, x double")
    rows = spectral.spectrogram(df, ["capture"], max_freq=2.0).collect()
    assert max(r["freq"] for r in rows) == 2.0 and max(r["bin"] for r in rows) == 20
    full = {(r["frame"], r["bin"]): r["magnitude"] for r in spectral.spectrogram(df, ["capture"]).collect()}
    assert all(full[(r["frame"], r["bin"])] == r["magnitude"] for r in rows)
