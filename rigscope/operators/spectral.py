"""Short-time Fourier magnitude of an ordered series, and its dominant bin.

Definition (periodic Hann window, hop ``H = L / 2``, ``H`` zeros padded at
both ends, the tail zero-padded to a whole frame, one-sided, no detrending,
scaled by the window sum):

    p_j = x[j - H] for H <= j < N + H, else 0
    X_f(k) = sum_{m < L} w_m p_{f H + m} exp(-2 pi i k m / L),  f = 0..ceil(N/H)
    magnitude = |X_f(k)| / sum(w),  t = f H / fs,  freq = k fs / L

Reading ``i`` falls in frames ``i div H`` and ``i div H + 1``, so every reading
is emitted twice with its offset in each frame.  Frames are grouped in chunks
of ``frames_per_task`` and transformed with NumPy's FFT in ``applyInPandas``:
a group never holds more than ``frames_per_task * L`` values, however long the
series, and a long series spreads over many groups.  All series share one
frequency grid because ``L`` is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FS = 100.0
DEFAULT_NPERSEG = 1000
FRAMES_PER_TASK = 256
# Magnitudes within this relative distance of the maximum are ties.
TIE_TOLERANCE = 1e-9


def hann(length: int) -> np.ndarray:
    """Periodic Hann window: 0.5 - 0.5 cos(2 pi m / L)."""
    m = np.arange(length, dtype=np.float64)
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * m / length)


def _frame_spectra(pdf: pd.DataFrame, nperseg: int) -> tuple[np.ndarray, np.ndarray]:
    """Frame ids and magnitude spectra (frames x bins) of one chunk."""
    frames = pdf["_frame"].to_numpy()
    offs = pdf["_m"].to_numpy()
    xs = pdf["_x"].to_numpy(dtype=np.float64, na_value=0.0)
    xs = np.where(np.isnan(xs), 0.0, xs)
    ids, inv = np.unique(frames, return_inverse=True)
    buf = np.zeros((len(ids), nperseg))
    buf[inv, offs] = xs
    win = hann(nperseg)
    mag = np.abs(np.fft.rfft(buf * win, axis=1)) / win.sum()
    return ids, mag


def _spectrum_fn(keys: list[str], nperseg: int, fs: float, max_freq: float | None = None):
    hop = nperseg // 2
    n_bins = nperseg // 2 + 1
    if max_freq is not None:
        n_bins = min(n_bins, int(np.floor(max_freq * nperseg / fs)) + 1)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, mag = _frame_spectra(pdf, nperseg)
        mag = mag[:, :n_bins]
        n = len(ids)
        out = {k: np.repeat(pdf[k].iloc[:1].to_numpy(), n * n_bins) for k in keys}
        frame = np.repeat(ids, n_bins)
        bins = np.tile(np.arange(n_bins), n)
        out.update({
            "frame": frame.astype(np.int32),
            "bin": bins.astype(np.int32),
            "t": frame * hop / fs,
            "freq": bins * fs / nperseg,
            "magnitude": mag.reshape(-1),
        })
        return pd.DataFrame(out)

    return fn


def _dominant_fn(keys: list[str], nperseg: int, fs: float):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, mag = _frame_spectra(pdf, nperseg)
        tail = mag[:, 1:]
        top = tail.max(axis=1, initial=0.0)
        tied = tail >= (top * (1.0 - TIE_TOLERANCE))[:, None]
        best = tied.argmax(axis=1) + 1
        out = {k: np.repeat(pdf[k].iloc[:1].to_numpy(), len(ids)) for k in keys}
        out.update({
            "frame": ids.astype(np.int32),
            "bin": best.astype(np.int32),
            "freq": best * fs / nperseg,
            "magnitude": mag[np.arange(len(ids)), best],
        })
        return pd.DataFrame(out)

    return fn


def _peak_fn(keys: list[str], nperseg: int, fs: float):
    dominant = _dominant_fn(keys, nperseg, fs)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        out = dominant(pdf)
        mag, k, rows = _frame_spectra(pdf, nperseg)[1], out["bin"].to_numpy(), np.arange(len(out))
        a, b, c = (mag[rows, np.clip(k + side, 0, nperseg // 2)] for side in (-1, 0, 1))
        bend = 2.0 * (a - 2.0 * b + c)
        inner = (k > 1) & (k < nperseg // 2) & (bend != 0)
        shift = np.where(inner, (a - c) / np.where(inner, bend, 1.0), 0.0)
        return out[keys + ["frame"]].assign(t=out["frame"] * (nperseg // 2) / fs, peak=(k + shift) * fs / nperseg)

    return fn


def _framed(series: DataFrame, keys: list[str], idx: str, value: str,
            nperseg: int, frames_per_task: int) -> DataFrame:
    if nperseg < 2 or nperseg % 2:
        raise ValueError("nperseg must be even and at least 2")
    hop = nperseg // 2
    i = F.col(idx).cast("bigint")
    first = (F.floor(i / F.lit(hop)) + 1).cast("int")
    m = F.pmod(i, F.lit(hop)).cast("int")
    pieces = F.array(
        F.struct(first.alias("_frame"), m.alias("_m")),
        F.struct((first - 1).alias("_frame"), (m + F.lit(hop)).alias("_m")))
    exploded = series.select(*keys, F.col(value).cast("double").alias("_x"),
                             F.inline(pieces))
    return exploded.withColumn("_chunk", F.floor(F.col("_frame") / F.lit(frames_per_task)))


def spectrogram(series: DataFrame, keys: Sequence[str], idx: str = "idx", value: str = "x",
                fs: float = DEFAULT_FS, nperseg: int = DEFAULT_NPERSEG,
                frames_per_task: int = FRAMES_PER_TASK,
                max_freq: float | None = None) -> DataFrame:
    """Short-time Fourier magnitude of ``value`` per series.

    ``series`` holds one row per reading with its 0-based position ``idx``.
    Returns keys, frame, bin, t, freq, magnitude; with ``max_freq`` only bins
    up to that frequency are emitted.
    """
    keys = list(keys)
    framed = _framed(series, keys, idx, value, nperseg, frames_per_task)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("frame", T.IntegerType()), T.StructField("bin", T.IntegerType()),
        T.StructField("t", T.DoubleType()), T.StructField("freq", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType())])
    return framed.groupBy(*keys, "_chunk").applyInPandas(
        _spectrum_fn(keys, nperseg, fs, max_freq), schema)


def dominant_frequency(series: DataFrame, keys: Sequence[str], idx: str = "idx",
                       value: str = "x", fs: float = DEFAULT_FS,
                       nperseg: int = DEFAULT_NPERSEG,
                       frames_per_task: int = FRAMES_PER_TASK) -> DataFrame:
    """Per frame, the strongest bin k >= 1 (near-ties to the smallest bin),
    with its frequency and magnitude.  Computed inside the same FFT task, so
    the full spectrum is never materialized."""
    keys = list(keys)
    framed = _framed(series, keys, idx, value, nperseg, frames_per_task)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("frame", T.IntegerType()), T.StructField("bin", T.IntegerType()),
        T.StructField("freq", T.DoubleType()), T.StructField("magnitude", T.DoubleType())])
    return framed.groupBy(*keys, "_chunk").applyInPandas(
        _dominant_fn(keys, nperseg, fs), schema)


def ridge(series: DataFrame, keys: Sequence[str], idx: str = "idx", value: str = "x", fs: float = DEFAULT_FS,
          nperseg: int = DEFAULT_NPERSEG, around: int = 2, frames_per_task: int = FRAMES_PER_TASK) -> DataFrame:
    """The track of the dominant frequency: keys, frame, t and ``freq``.

    A parabola through the strongest bin and its neighbours places the peak between
    bins; ``freq`` is the median peak of the frame and ``around`` frames on either side, as
    far as they exist. The median runs over one row per frame, so it crosses the
    chunks in which frames are transformed.
    """
    keys = list(keys)
    schema = T.StructType([f for f in series.schema.fields if f.name in keys] + [
        T.StructField("frame", T.IntegerType()), T.StructField("t", T.DoubleType()), T.StructField("peak", T.DoubleType())])
    peaks = _framed(series, keys, idx, value, nperseg, frames_per_task).groupBy(*keys, "_chunk").applyInPandas(_peak_fn(keys, nperseg, fs), schema)
    near = F.sort_array(F.collect_list("peak").over(Window.partitionBy(*keys).orderBy("frame").rangeBetween(-around, around)))
    middle = (F.get("_near", F.floor((F.size("_near") - 1) / 2).cast("int")) + F.get("_near", F.floor(F.size("_near") / 2).cast("int"))) / 2
    return peaks.withColumn("_near", near).select(*keys, "frame", "t", middle.alias("freq"))
