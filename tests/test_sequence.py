"""Ordered operators: cycle numbering, positions, slices, sampling rate and
gaps, checked against plain Python over small recordings."""

from __future__ import annotations

import math
import random

import pytest

from rigscope.operators import sequence

SCHEMA = "capture string, seq long, time double, x double, y double, z double"


def _brute_cycles(xs):
    out, prev, cyc = [], False, 0
    for x in xs:
        pos = x is not None and not math.isnan(x) and x >= 0
        edge = pos and not prev
        cyc += int(edge)
        out.append((edge, cyc))
        prev = pos
    return out


def _frame(spark, captures):
    rows = []
    for cap, xs in captures.items():
        for i, x in enumerate(xs):
            rows.append((cap, i, i / 100.0, x, 0.0, 1.0))
    return spark.createDataFrame(rows, SCHEMA)


def test_fixture_examples(spark):
    df = _frame(spark, {"a": [-1.0, 0.0, 1.0, -1.0, -1.0, 2.0, -3.0, 0.0],
                        "b": [1.0, float("nan"), 1.0]})
    got = {(r["capture"], r["seq"]): r["cycle"] for r in sequence.segment(df).collect()}
    assert [got[("a", i)] for i in range(8)] == [0, 1, 1, 1, 1, 2, 2, 3]
    assert [got[("b", i)] for i in range(3)] == [1, 1, 2]


@pytest.mark.parametrize("block", [1, 2, 3, 7, 64])
def test_segmentation_does_not_depend_on_blocks(spark, block):
    rng = random.Random(block)
    caps = {f"c{k}": [rng.choice([-1.0, 0.0, 1.0, float("nan"), -0.5, 2.0])
                      for _ in range(rng.randint(1, 60))] for k in range(5)}
    df = _frame(spark, caps)
    # Re-sent readings and gaps must not change the labels.
    dup = df.where("seq % 5 = 0")
    gappy = df.unionByName(dup).where("seq % 11 != 3")
    got = {(r["capture"], r["seq"]): (r["edge"], r["cycle"], r["idx"])
           for r in sequence.segment(gappy, block_size=block, with_idx=True).collect()}
    for cap, xs in caps.items():
        kept = [(i, x) for i, x in enumerate(xs) if i % 11 != 3]
        want = _brute_cycles([x for _, x in kept])
        for j, ((i, _), (edge, cyc)) in enumerate(zip(kept, want)):
            assert got[(cap, i)] == (edge, cyc, j)
    assert len(got) == sum(len([i for i in range(len(xs)) if i % 11 != 3]) for xs in caps.values())


def test_positions_and_slices(spark):
    caps = {"long": [float(i) for i in range(50)], "short": [1.0, 2.0]}
    df = _frame(spark, caps).where("seq not in (3, 4)")
    df = df.unionByName(df.where("seq = 10"))
    pos = {(r["capture"], r["seq"]): r["idx"] for r in
           sequence.positions(df, ["capture"], "seq", block_size=4).collect()}
    assert pos[("long", 5)] == 3 and pos[("long", 49)] == 47 and pos[("short", 1)] == 1
    sl = sequence.slice_positions(df, ["capture"], "seq", 2, 6, block_size=4).collect()
    assert sorted((r["capture"], r["idx"], r["seq"]) for r in sl) == [
        ("long", 2, 2), ("long", 3, 5), ("long", 4, 6), ("long", 5, 7)]


def test_sampling_rate_on_a_known_clock(spark):
    n = 35
    rows = [("r", i, i / 10.0, 0.0, 0.0, 0.0) for i in range(n) if i != 12]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["block"]: r["hz"] for r in sequence.sampling_rate(df, block=10).collect()}
    # Blocks 0-2 are complete (seq 29 reached), block 3 is not.
    assert sorted(got) == [0, 1, 2]
    assert got[0] is None
    assert got[1] == pytest.approx(10.0) and got[2] == pytest.approx(10.0)


def test_reading_gaps(spark):
    rows = [("g", s, float(s), float("nan") if s == 4 else 1.0, 0.0, 0.0) for s in (0, 1, 2, 4, 4, 7)]
    r = sequence.reading_gaps(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (r["n_rows"], r["n_readings"], r["max_seq"], r["n_missing"], r["n_resent"],
            r["n_nan"], r["span_s"]) == (6, 5, 7, 3, 1, 1, 7.0)


def test_no_window_over_a_whole_capture(spark):
    df = _frame(spark, {"a": [1.0, -1.0]})
    plan = sequence.segment(df)._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "Window [" in line:
            assert "_blk" in line, line
