"""Hand-worked cases for the edge rules of features, windows, expiries, payouts and settlements."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tickwright.functions.expiry import digital_order_expiry, digital_strike_expiry, nearest_expiry, option_type_of
from tickwright.functions.instrument import old_code
from tickwright.functions.names import strip_prefix
from tickwright.functions.pricing import payout_from_commission, profit_from_ask, truncate_int
from tickwright.operators.catalog import open_by_schedule
from tickwright.operators.features import build_features
from tickwright.operators.history import feed_bars, merge_history
from tickwright.schemas import CANDLES, FEED_CANDLES
from tickwright.sources.messages import messages

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def candles(spark, closes, symbol="AAA", timeframe=60, volumes=None):
    rows = [(symbol, timeframe, T0 + dt.timedelta(seconds=timeframe * i), float(c), float(c), float(c), float(c),
             float(volumes[i]) if volumes else 1.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, CANDLES)


def test_feature_rows_match_worked_values(spark):
    got = build_features(candles(spark, [10, 10, 12, 11, 11, 14])).orderBy("ts").collect()
    want = [  # close, sma_5, ema_5, close_diff, rsi_14, ret, volatility, next_close
        (10, 10, 10, None, None, 0, 0, 10),
        (10, 10, 10, 0, None, 0, 0, 12),
        (12, 10.666667, 10.666667, 2, 100, 0.2, 0.115470, 11),
        (11, 10.75, 10.777778, -1, 66.666667, -0.083333, 0.120474, 11),
        (11, 10.8, 10.851852, 0, 66.666667, 0, 0.105145, 14),
        (14, 11.6, 11.901235, 3, 83.333333, 0.272727, 0.138603, None),
    ]
    cols = ["close", "sma_5", "ema_5", "close_diff", "rsi_14", "ret", "volatility", "next_close"]
    for row, exp in zip(got, want):
        for c, e in zip(cols, exp):
            v = row[c]
            assert (v is None) == (e is None), (c, v, e)
            if e is not None:
                assert v == pytest.approx(e, abs=1e-6), (c, v, e)


def test_schedule_is_strict_on_both_ends(spark):
    df = spark.createDataFrame([(100,), (150,), (200,)], "t long").withColumn(
        "s", F.array(F.struct(F.lit(100).cast("long").alias("open"), F.lit(200).cast("long").alias("close"))))
    got = [r["o"] for r in df.select(open_by_schedule("s", F.col("t")).alias("o")).orderBy("t").collect()]
    assert got == [False, True, False]
    empty = spark.createDataFrame([(150,)], "t long").withColumn("s", F.array().cast("array<struct<open:long,close:long>>"))
    assert empty.select(open_by_schedule("s", F.col("t")).alias("o")).first()["o"] is False


def test_payout_and_profit(spark):
    r = spark.createDataFrame([("front.EURUSD", 15, 55.0)], "name string, c int, ask double").select(
        strip_prefix("name").alias("n"), payout_from_commission("c").alias("p"),
        profit_from_ask("ask").alias("profit"), truncate_int(profit_from_ask("ask")).alias("payout")).first()
    assert (r["n"], r["p"]) == ("EURUSD", pytest.approx(0.85))
    assert r["profit"] == pytest.approx(81.818182, abs=1e-6)
    assert r["payout"] == 81
    zero = spark.createDataFrame([(0.0,), (None,)], "ask double").select(profit_from_ask("ask").alias("p")).collect()
    assert [z["p"] for z in zero] == [None, None]


@pytest.mark.parametrize("t,d,expiry,kind", [(29, 1, 60, 3), (30, 1, 120, 3), (0, 10, 300, 3), (599, 5, 900, 3),
                                             (0, 15, 900, 1), (600, 15, 1800, 1)])
def test_turbo_binary_expiry(spark, t, d, expiry, kind):
    r = spark.createDataFrame([(t, d)], "t long, d int").select(nearest_expiry("t", "d").alias("e")).select(
        F.col("e.expiry").alias("x"), option_type_of(F.col("e.idx")).alias("k")).first()
    assert (r["x"], r["k"]) == (expiry, kind)


@pytest.mark.parametrize("t,order,strike", [(269, 300, None), (270, 600, None), (290, None, 300), (291, None, 600)])
def test_digital_expiry_rules(spark, t, order, strike):
    r = spark.createDataFrame([(t, 5)], "t long, d int").select(
        digital_order_expiry("t", "d").alias("o"), digital_strike_expiry("t", "d").alias("s")).first()
    if order is not None:
        assert r["o"] == order
    if strike is not None:
        assert r["s"] == strike


def test_old_instrument_code(spark):
    df = spark.createDataFrame([("EURUSD", dt.datetime(2019, 7, 19, 12, 50, tzinfo=UTC), 5)],
                               "name string, e timestamp, d int")
    assert df.select(old_code("name", "e", "d", F.lit("P")).alias("c")).first()["c"] == "doEURUSD201907191250PT5MPSPT"


def test_forming_bar_is_dropped_and_stored_row_wins(spark):
    catalog = spark.createDataFrame([(T0, "digital", 7, "AAA")], "snapshot_at timestamp, catalog string, active_id long, name string")
    start = int(T0.timestamp())
    rows = [("r1", 0, 7, 300, 1, start, start + 300, 1.0, 1.0, 1.0, 1.0, 1.0, T0 + dt.timedelta(seconds=300)),
            ("r1", 0, 7, 300, 2, start + 300, start + 600, 2.0, 2.0, 2.0, 2.0, 1.0, T0 + dt.timedelta(seconds=300))]
    bars = feed_bars(spark.createDataFrame(rows, FEED_CANDLES), catalog).collect()
    assert [b["ts"] for b in bars] == [T0.replace(tzinfo=None)] or [b["ts"].timestamp() for b in bars] == [T0.timestamp()]
    old = candles(spark, [10.0], symbol="AAA", timeframe=300)
    new = candles(spark, [11.0], symbol="AAA", timeframe=300)
    merged = merge_history(old, new).collect()
    assert [m["close"] for m in merged] == [10.0]
    again = merge_history(merge_history(old, new), new).collect()
    assert [m["close"] for m in again] == [10.0]


def test_ret_rules_for_zero_prices(spark):
    got = [r["ret"] for r in build_features(candles(spark, [0.0, 0.0, 5.0, 10.0])).orderBy("ts").collect()]
    assert got[0] == 0 and got[1] == 0 and got[2] is None and math.isclose(got[3], 1.0)
