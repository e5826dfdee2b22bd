"""Printing reals like C's %f, and the print-then-parse round trip."""

from __future__ import annotations

import math
import random
import struct

from rigscope.functions.formatting import with_fixed6, with_log_line
from rigscope.operators import logs


def _c_format(v: float) -> str:
    if math.isnan(v):
        return "nan"
    return "%f" % v


def _values() -> list[float]:
    rng = random.Random(7)
    vals = [0.0078125, -0.0078125, 0.0, -0.0, -1e-7, 1e-7, 0.5e-6, 1.5e-6, 2.5e-6,
            0.1234565, 355174.825426, -15.99951171875, 16.0, 999999.9999995, 123456789.0000005,
            float("nan"), float("inf"), float("-inf"), 1e12, -8.9e12, 2.0 ** 40 + 0.5,
            9007199254740.992188, 2.0 ** 53 + 2, -(2.0 ** 62), math.nextafter(2.0 ** 63, 0)]
    # Every sensor step k / 2048 in +-16 g, some of which are exact ties at six decimals.
    vals += [k / 2048 for k in range(-32768, 32768, 7)]
    # Exact ties (odd multiples of 5e-7 that are representable) and random doubles.
    vals += [k / 2 ** 20 for k in range(0, 2 ** 20, 997)]
    vals += [rng.uniform(-1e6, 1e6) for _ in range(3000)]
    vals += [struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(2000)]
    return [v for v in vals if math.isnan(v) or abs(v) < 2.0 ** 63]


def test_fixed6_matches_c_printf(spark):
    vals = _values()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v double")
    got = {r["i"]: r["s"] for r in with_fixed6(df, {"s": "v"}).collect()}
    bad = [(vals[i], got[i], _c_format(vals[i])) for i in range(len(vals))
           if got[i] != _c_format(vals[i])]
    assert not bad, bad[:10]


def test_log_line_layout(spark):
    df = spark.createDataFrame([(12.5, 7, 0, 3, 0.25, -1.0, 1.0)],
                               "time double, cycle long, conf long, run long, x double, y double, z double")
    assert with_log_line(df).collect()[0]["value"] == "12.500000:7:0:3:0.250000,-1.000000,1.000000"


def test_format_then_parse_rounds_to_six_decimals(spark):
    rng = random.Random(3)
    rows = [("p", i, rng.uniform(0, 1e6), rng.randint(0, 10 ** 6), rng.randint(0, 17),
             rng.randint(0, 10 ** 5), rng.uniform(-16, 16), rng.uniform(-16, 16), float("nan"))
            for i in range(500)]
    df = spark.createDataFrame(
        rows, "path string, line_no long, time double, cycle long, conf long, run long, "
              "x double, y double, z double")
    back = {r["line_no"]: r for r in logs.clean_logs(logs.format_samples(df)).collect()}
    assert len(back) == len(rows)
    for r in rows:
        b = back[r[1]]
        assert b["time"] == float("%f" % r[2]) and b["x"] == float("%f" % r[6])
        assert (b["cycle"], b["conf"], b["run"]) == (r[3], r[4], r[5])
        assert math.isnan(b["z"])
