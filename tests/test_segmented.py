"""Segmented ordered scans equal a plain per-key window, whatever the segment width."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberline.operators import ordered as O
from emberline.operators.asof import asof_latest

EPOCH = dt.datetime(2025, 3, 3)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40_000_000),
              st.one_of(st.none(), st.floats(-50, 150, allow_nan=False).map(lambda x: round(x, 2)))),
    min_size=1, max_size=40)
widths = st.sampled_from(["1s", "3s", "10s", "1h", 1_000_000])


def _frame(spark, rows):
    data = [(k, EPOCH + dt.timedelta(microseconds=t), i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, ts timestamp, id long, v double")


def _plain(df):
    w = Window.partitionBy("k").orderBy("ts", "id")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return df.select("id", F.count("*").over(run).alias("n"), F.sum("v").over(run).alias("s"),
                     F.lag("v").over(w).alias("p"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, width=widths, budget=st.sampled_from([None, 1, 3]))
def test_scans_match_plain_windows(spark, rows, width, budget):
    df = _frame(spark, rows).repartition(3)
    seg_width = width if isinstance(width, str) else "1s"
    split = None if budget is None or seg_width == "1s" else ("1s", budget)
    out = O.running_count(df, ["k"], ["ts", "id"], "ts", seg_width, "n", split=split)
    out = O.running_sum(out, ["k"], ["ts", "id"], "ts", seg_width, "v", "s", split=split)
    out = O.previous_row(out, ["k"], ["ts", "id"], "ts", seg_width, ["v"], "prev", split=split)
    out = O.prefix_max_before(out, ["k"], ["ts", "id"], "ts", seg_width, "v", "m", split=split)
    got = {r.id: (r.n, r.s, r.prev.v if r.prev is not None else None, r.m)
           for r in out.select("id", "n", "s", "prev", "m").collect()}
    want = {r.id: (r.n, r.s, r.p, r.m) for r in _plain(df).collect()}
    assert set(got) == set(want)
    for i, (n, s, p, m) in want.items():
        gn, gs, gp, gm = got[i]
        assert gn == n and gp == p and gm == m
        assert (gs is None and s is None) or abs(gs - s) < 1e-6


@settings(max_examples=10, deadline=None)
@given(left=rows_strategy, right=rows_strategy, width=st.sampled_from(["1s", "5s", "1h"]), budget=st.sampled_from([1, 3, 1000]))
def test_asof_matches_brute_force(spark, left, right, width, budget):
    lf = _frame(spark, left)
    rf = _frame(spark, right).withColumnRenamed("ts", "rts").withColumnRenamed("id", "rid") \
        .withColumnRenamed("v", "rv")
    got = {r.id: (r.hit.rv if r.hit is not None else None, r.hit.rid if r.hit is not None else None)
           for r in asof_latest(lf, rf, ["k"], "ts", "rts", ["rid"], ["rid", "rv"], width, "hit", budget)
           .collect()}
    for i, (k, t, _) in enumerate(left):
        cands = [(rt, j, rv) for j, (rk, rt, rv) in enumerate(right) if rk == k and rt <= t]
        best = max(cands) if cands else None
        want = (best[2], best[1]) if best else (None, None)
        assert got[i] == want


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, budget=st.integers(1, 5))
def test_adaptive_segments_match_plain_window(spark, rows, budget):
    df = _frame(spark, rows)
    out = O.prefix_max_before(df, ["k"], ["ts", "id"], "ts", "10s", "v", "m",
                              copies=df.unionByName(df), split=("1s", budget))
    got = {r.id: r.m for r in out.select("id", "m").collect()}
    want = {r.id: r.m for r in _plain(df).collect()}
    assert got == want


def test_burst_split_keeps_watermarks(spark):
    from emberline.operators import lateness as L
    from emberline.sources import read_table
    from tests.conftest import data_dir
    raw = read_table(spark, data_dir("odd"), "sensor_readings").select(
        "reading_id", "sensor_id", "event_ts", "arrival_ts")
    rows = raw.dropDuplicates(["reading_id"])
    coarse = L.with_watermark_column(rows, "5s", copies=raw)
    split = L.with_watermark_column(rows, "5s", copies=raw, max_segment_rows=3)
    joined = coarse.alias("a").join(split.alias("b"), "reading_id")
    assert joined.count() == rows.count()
    assert joined.filter(~F.col("a.watermark").eqNullSafe(F.col("b.watermark"))).count() == 0
