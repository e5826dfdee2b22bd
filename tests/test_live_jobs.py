"""Live jobs over the recorded topic, checked against plain Python."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from rigscope.plans import live

from conftest import data_root

FIELDS = ("time", "cycle", "conf", "run", "x", "y", "z")


def _py_real(s: str):
    t = s.strip("".join(chr(c) for c in range(0x21)))
    low = t.lower()
    if low in ("nan", "+nan", "-nan"):
        return math.nan
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if low in ("-inf", "-infinity"):
        return -math.inf
    import re
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def _py_int(s: str):
    import re
    t = s.strip("".join(chr(c) for c in range(0x21)))
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2 ** 63 <= int(t) < 2 ** 63:
        return int(t)
    return None


def _py_parse(value: bytes | None):
    if value is None:
        return (None,) * 7
    parts = value.decode("utf-8", errors="replace").replace(",", ":").split(":")
    out = []
    for i, name in enumerate(FIELDS):
        raw = parts[i] if i < len(parts) else None
        if raw is None:
            out.append(None)
        elif name in ("cycle", "conf", "run"):
            out.append(_py_int(raw))
        else:
            out.append(_py_real(raw))
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_stream_matches_python(spark, folder):
    path = os.path.join(data_root(), folder)
    table = pq.read_table(os.path.join(path, "stream_records.parquet")).to_pylist()
    got = {(r["partition"], r["offset"]): r for r in live.parse_stream(spark, path).collect()}
    assert len(got) == len(table)
    for rec in table:
        g = got[(rec["partition"], rec["offset"])]
        want = _py_parse(rec["value"])
        for name, w in zip(FIELDS, want):
            v = g[name]
            assert (v is None and w is None) or (v == w) or (
                isinstance(v, float) and math.isnan(v) and math.isnan(w)), (rec, name, v, w)
        if rec["key"] is not None and g["device"] is not None:
            assert g["device"].replace("�", "") == rec["key"].decode("utf-8", "replace").replace("�", "")


def test_threshold_refit_equals_exact_fit_over_all_cycles(spark):
    path = os.path.join(data_root(), "sf0.001")
    table = pq.read_table(os.path.join(path, "stream_records.parquet")).to_pylist()
    extents = {}
    for rec in table:
        if rec["value"] is None:
            continue
        try:
            rec["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        f = _py_parse(rec["value"])
        parts = rec["value"].decode().replace(",", ":").split(":")
        if len(parts) != 7 or any(v is None for v in f) or math.isnan(f[0]):
            continue
        dev = rec["key"].decode("utf-8", "replace") if rec["key"] is not None else None
        k = (dev, f[2], f[3], f[1])
        lo, hi = extents.get(k, (f[0], f[0]))
        extents[k] = (min(lo, f[0]), max(hi, f[0]))
    band = {}
    for (dev, conf, run, cyc), (lo, hi) in extents.items():
        d = hi - lo
        if 0.05 < d < 100:
            band.setdefault(conf, []).append(d)
    got = {r["conf"]: r for r in live.live_threshold_refit(spark, path).collect()}
    fitted = {c: r for c, r in got.items() if r["source"] == "fitted"}
    assert set(fitted) == set(band)
    for conf, vals in band.items():
        assert fitted[conf]["q99"] == pytest.approx(float(np.quantile(vals, 0.99)), rel=1e-12)
        assert fitted[conf]["n_cycles"] == len(vals)
