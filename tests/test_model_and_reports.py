"""Forecaster maths, training on Spark, the run report, approximate aggregates and the backfill plan."""

from __future__ import annotations

import datetime as dt
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickwright.plans import message_log, tick_bars
from tickwright.schemas import FEED_CANDLES
from tickwright.sources.backfill import fetch_pages, page_plan

UTC = dt.timezone.utc


def sine_windows(spark, n=160, L=12):
    t = np.arange(n + L + 1)
    s = np.sin(t / 5.0)
    rows = []
    for i in range(n):
        x = [[float(v)] for v in s[i:i + L]]
        rows.append(("SIN", 60, dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(minutes=i),
                     "train" if i < int(n * 0.8) else "test", x, float(s[i + L]), float(s[i + L])))
    return spark.createDataFrame(rows, "symbol string, timeframe int, end_ts timestamp, split string, "
                                       "x array<array<float>>, y float, y_raw float")


def test_approx_quantiles_are_actual_prices_within_rank_error(spark, sf001):
    q = tick_bars.approx_price_quantiles(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/ticks.parquet").drop_duplicates("tick_id")
    raw = raw[raw["price"] > 0]
    raw["day"] = raw["ts"].dt.tz_convert("UTC").dt.date
    for _, r in q.sample(min(40, len(q)), random_state=1).iterrows():
        prices = np.sort(raw[(raw["active_id"] == r["active_id"]) & (raw["day"] == r["day"])]["price"].to_numpy())
        assert len(prices) == r["n"]
        for qq, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            ranks = np.flatnonzero(prices == r[col]) + 1
            assert len(ranks), col
            exact = math.ceil(qq * r["n"])
            assert min(abs(ranks - exact)) <= max(1, 0.01 * r["n"]), (col, ranks, exact)


def test_approx_distinct_traders_close_to_exact(spark, sf001):
    got = message_log.approx_distinct_traders(spark, sf001).toPandas()
    deals = message_log.live_deals(spark, sf001).withColumn("day", F.to_date("created_at"))
    exact = deals.groupBy("active_id", "day").agg(F.count_distinct("user_id").alias("exact")).toPandas()
    m = got.merge(exact, on=["active_id", "day"], how="left").fillna({"exact": 0})
    small = m["exact"] < 100
    assert (m.loc[small, "traders"] == m.loc[small, "exact"]).all()
    assert ((m["traders"] - m["exact"]).abs() <= 0.1 * m["exact"]).all()


def test_backfill_pages_and_fetch(spark):
    assets = spark.createDataFrame([(7,)], "active_id long")
    as_of = dt.datetime(2026, 3, 30, tzinfo=UTC)
    plan = page_plan(assets, 300, 30, as_of).orderBy("page").collect()
    needed = 30 * 86400 // 300
    assert len(plan) == math.ceil(needed / 1000)
    assert sum(p["bars"] for p in plan) == needed
    assert plan[0]["last_start"].timestamp() == (int(as_of.timestamp()) // 300) * 300
    assert all(p["bars"] == 1000 for p in plan[:-1])

    def fetch(active_id, timeframe, first, last):
        # Made-up bars: one flat bar per start, as a history reply would carry.
        starts = range(first, last + 1, timeframe)
        return pd.DataFrame({"request_id": f"r{first}", "page": 0, "active_id": active_id, "size": timeframe,
                             "bar_id": list(starts), "start_epoch": list(starts),
                             "end_epoch": [s + timeframe for s in starts], "open": 1.0, "max": 1.0, "min": 1.0,
                             "close": 1.0, "volume": 1.0,
                             "received_at": pd.Timestamp(as_of)})

    got = fetch_pages(spark.createDataFrame(plan[:2]), 300, fetch)
    assert got.schema == FEED_CANDLES
    assert got.count() == 2000


def test_leaderboard_page_is_a_rank_range_of_the_leaderboard(spark, sf001):
    from tickwright.plans.orders import leaderboard_page, trader_leaderboard
    full = trader_leaderboard(spark, sf001).toPandas()
    page = leaderboard_page(spark, sf001, 3, 7).toPandas()
    want = full[(full["world_rank"] >= 3) & (full["world_rank"] <= 7)]
    assert sorted(page["user_id"]) == sorted(want["user_id"])
    ranks = full.sort_values("total_pnl", ascending=False)["world_rank"].tolist()
    assert ranks == sorted(ranks) and ranks[0] == 1
