"""Decoding register bytes into g, degrees Celsius and gyro counts."""

from __future__ import annotations

import pytest

from rigscope.operators import registers
from rigscope.schemas import REGISTER_COLUMNS

# (high, low) -> (signed word, g at range selector 3, degrees C to 6 decimals)
CASES = [
    ((0, 0), (0, 0.0, 36.53)),
    ((8, 0), (2048, 1.0, 42.553529)),
    ((127, 255), (32767, 15.99951171875, 132.903529)),
    ((128, 0), (-32768, -16.0, -59.846471)),
    ((255, 255), (-1, -0.00048828125, 36.527059)),
    ((254, 172), (-340, -0.166015625, 35.53)),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = []
    for i, ((h, l), _) in enumerate(CASES):
        rows.append(("dump", i) + (h, l) * 7)
    rows.append(("dump", 99) + (1, 2) * 6 + (3, None))   # line cut short
    schema = "path string, line_no long, " + ", ".join(f"{c} int" for c in REGISTER_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    return {r["line_no"]: r for r in registers.decode(df).collect()}


def test_decoding_table(decoded):
    for i, (_, (word, g, temp)) in enumerate(CASES):
        r = decoded[i]
        assert r["gyro_x"] == word and r["gyro_z"] == word
        assert r["accel_x"] == g and r["accel_z"] == g
        assert round(r["temp_c"], 6) == temp


def test_null_byte_gives_null(decoded):
    r = decoded[99]
    assert r["gyro_z"] is None and r["gyro_y"] == 258


def test_range_selector(spark):
    schema = "path string, line_no long, " + ", ".join(f"{c} int" for c in REGISTER_COLUMNS)
    df = spark.createDataFrame([("d", 0) + (8, 0) * 7], schema)
    assert registers.decode(df, afs_sel=0).collect()[0]["accel_y"] == 0.125
    with pytest.raises(ValueError):
        registers.decode(df, afs_sel=4)
