"""Operators checked against brute-force versions on small, deliberately awkward inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwright.operators.asof import asof_join
from tickwright.operators.ema import add_ema
from tickwright.operators.features import FEATURE_COLUMNS, build_features
from tickwright.operators.incremental import changed_rows, update_features
from tickwright.operators.ticks import to_candles
from tickwright.schemas import CANDLES, TICKS
from tickwright.session import cut_lineage

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def random_candles(spark, n_series=3, n=60, seed=1, timeframe=60):
    rng = random.Random(seed)
    rows = []
    for s in range(n_series):
        t, price = 0, 100.0 + s
        for _ in range(n):
            t += timeframe * rng.choice([1, 1, 1, 2, 5])  # gaps
            price = max(0.5, price + rng.uniform(-1, 1))
            o, c = price, price + rng.uniform(-0.5, 0.5)
            vol = None if rng.random() < 0.03 else float(rng.randint(1, 100))
            rows.append((f"S{s}", timeframe, T0 + dt.timedelta(seconds=t), o, max(o, c) + 0.1, min(o, c) - 0.1, c, vol))
    return spark.createDataFrame(rows, CANDLES)


def ema_reference(values, span):
    a = 2.0 / (span + 1)
    out, e = [], None
    for x in values:
        e = x if e is None else e + a * (x - e)
        out.append(e)
    return out


@pytest.mark.parametrize("block_bars", [3, 256])
def test_blocked_ema_equals_recursion(spark, block_bars):
    df = random_candles(spark, n_series=3, n=80)
    got = add_ema(df, ["symbol", "timeframe"], "timeframe", (5, 50, 200), block_bars=block_bars).toPandas()
    for _, g in got.sort_values("ts").groupby("symbol"):
        for p in (5, 50, 200):
            np.testing.assert_allclose(g[f"ema_{p}"].to_numpy(), ema_reference(g["close"].tolist(), p), rtol=1e-10)


def test_seeded_ema_continues_a_run(spark):
    df = random_candles(spark, n_series=1, n=50)
    full = add_ema(df, ["symbol", "timeframe"], "timeframe", (10,), block_bars=4).toPandas().sort_values("ts")
    cut = full["ts"].iloc[29]
    seed = spark.createDataFrame([("S0", 60, float(full["ema_10"].iloc[29]))], "symbol string, timeframe int, seed_10 double")
    tail = add_ema(df.filter(F.col("ts") > F.lit(cut)), ["symbol", "timeframe"], "timeframe", (10,), block_bars=4,
                   seed=seed).toPandas().sort_values("ts")
    np.testing.assert_allclose(tail["ema_10"].to_numpy(), full["ema_10"].iloc[30:].to_numpy(), rtol=1e-10)


def test_asof_join_equals_brute_force(spark):
    rng = random.Random(3)
    left = [(k, rng.randint(0, 1000), i) for i, k in enumerate(rng.choice("ab") for _ in range(120))]
    right = [(k, rng.randint(0, 1000), float(i), rng.randint(0, 3)) for i, k in enumerate(rng.choice("abc") for _ in range(60))]
    L = spark.createDataFrame(left, "k string, t long, id long")
    R = spark.createDataFrame(right, "k string, t long, v double, tb long")
    for strict, tol in ((False, None), (True, None), (False, 150)):
        got = {r["id"]: r["v"] for r in asof_join(L, R, ["k"], "t", "t", ["v"], bucket=64, tolerance=tol,
                                                  right_tiebreak=["tb"], strict=strict).collect()}
        for k, t, i in left:
            cands = [(rt, tb, v) for rk, rt, v, tb in right if rk == k and (rt < t if strict else rt <= t)
                     and (tol is None or t - rt <= tol)]
            want = max(cands)[2] if cands else None
            assert got[i] == want, (strict, tol, k, t)


def test_candles_do_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    rows, tid = [], 0
    for _ in range(400):
        tid += 1
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 3600))
        price = rng.choice([None, 0.0, 1.0 + rng.random()])
        row = (tid, rng.choice([1, 2, 3]), rng.choice(["ab", "ab ", "AB"]), ts, price, rng.choice([None, 5]), ts)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)  # a resent copy
    df = spark.createDataFrame(rows, TICKS)
    a = to_candles(df, 300).toPandas().sort_values(["active_id", "ts"]).reset_index(drop=True)
    b = to_candles(df.repartition(7).orderBy(F.rand(1)), 300).toPandas().sort_values(["active_id", "ts"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    assert set(a["symbol"]) <= {"AB"}


def test_series_are_independent_and_past_rows_are_stable(spark):
    df = random_candles(spark, n_series=3, n=40)
    alone = build_features(df.filter(F.col("symbol") == "S1")).toPandas().sort_values("ts").reset_index(drop=True)
    together = build_features(df).filter(F.col("symbol") == "S1").toPandas().sort_values("ts").reset_index(drop=True)
    pd.testing.assert_frame_equal(alone, together)
    cut = together["ts"].iloc[25]
    changed = df.withColumn("close", F.when(F.col("ts") > F.lit(cut), F.col("close") * 3).otherwise(F.col("close")))
    past = build_features(changed).filter((F.col("symbol") == "S1") & (F.col("ts") < F.lit(cut))).toPandas()
    pd.testing.assert_frame_equal(past.sort_values("ts").reset_index(drop=True),
                                  together[together["ts"] < cut].reset_index(drop=True))


def test_incremental_update_equals_full_rebuild(spark):
    df = random_candles(spark, n_series=2, n=260)
    cut = T0 + dt.timedelta(hours=4)
    old = build_features(df.filter(F.col("ts") < F.lit(cut)))
    new = df.filter(F.col("ts") >= F.lit(cut))
    full = build_features(df).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    once = update_features(old, new)
    got = once.toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)[FEATURE_COLUMNS]
    pd.testing.assert_frame_equal(got, full[FEATURE_COLUMNS], rtol=1e-9, atol=1e-9)
    # What an update writes: the new rows, and the last old row of each series, which now knows the next close.
    changed = changed_rows(old, new).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    ends = old.groupBy("symbol").agg(F.max("ts").alias("end")).toPandas().set_index("symbol")["end"]
    want = got[got["ts"] >= got["symbol"].map(ends)].reset_index(drop=True)
    assert len(changed) == new.count() + 2
    pd.testing.assert_frame_equal(changed[FEATURE_COLUMNS], want, rtol=1e-12, atol=1e-12)
    # The updated set is stored as a table before the same bars arrive again.
    stored = cut_lineage(once)
    assert changed_rows(stored, new).isEmpty()
    twice = update_features(stored, new).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)[FEATURE_COLUMNS]
    pd.testing.assert_frame_equal(twice, got, rtol=1e-12, atol=1e-12)


def test_bars_of_all_sizes_deal_the_ticks_once(spark, sf001):
    from tickwright.operators.ticks import to_multi_candles
    from tickwright.sources.tables import read_table
    ticks = read_table(spark, sf001, "ticks")
    inside_an_hour = to_multi_candles(ticks, (1, 5, 60, 3600))
    plan = inside_an_hour._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # copies by tick_id, then asset and hour
    sizes = (1, 7, 60, 3600, 7200, 604800)  # 7 neither divides an hour nor holds whole ones
    totals = to_multi_candles(ticks, sizes, offset_s=4 * 86400).groupBy("size").agg(F.sum("ticks").alias("n"), F.max("high").alias("h"))
    rows = totals.collect()
    assert {r["size"] for r in rows} == set(sizes) and len({(r["n"], r["h"]) for r in rows}) == 1
