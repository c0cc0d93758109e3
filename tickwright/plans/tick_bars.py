"""Jobs over the trade-tick table: candles, indicators, EMAs, lateness, quantiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.ema import DEFAULT_SPANS, add_ema
from tickwright.operators.features import indicator_slice
from tickwright.operators.ticks import BROKER_SIZES, distinct_ticks, to_candles, to_multi_candles, usable_ticks
from tickwright.sources.tables import read_table

UTC = dt.timezone.utc


def ticks_to_candles(spark: SparkSession, root: str, timeframe: int = 300) -> DataFrame:
    """OHLCV bars per asset and bucket of ``timeframe`` seconds."""
    return to_candles(read_table(spark, root, "ticks"), timeframe)


def hourly_indicator_slice(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tick candles with 20-bar SMA, close change, 14-bar RSI and next close."""
    bars = to_candles(read_table(spark, root, "ticks"), 3600, with_symbol=False)
    out = indicator_slice(bars, ("active_id",))
    return out.select("active_id", "ts", "open", "high", "low", "close", "volume",
                      "sma_20", "close_diff", "rsi_14", "next_close")


def tick_ema_indicators(spark: SparkSession, root: str) -> DataFrame:
    """EMAs of one-minute tick closes for spans 5 to 200, every earlier bar counting."""
    bars = to_candles(read_table(spark, root, "ticks"), 60, with_symbol=False)
    out = add_ema(bars.select("active_id", "ts", "close"), ["active_id"], 60, DEFAULT_SPANS)
    return out.select("active_id", "ts", "close", *[f"ema_{p}" for p in DEFAULT_SPANS])


def multi_timeframe_candles(spark: SparkSession, root: str) -> DataFrame:
    """Tick candles for all nineteen broker bar sizes in one pass."""
    return to_multi_candles(read_table(spark, root, "ticks"), BROKER_SIZES)


def period_change(spark: SparkSession, root: str,
                  as_of: dt.datetime = dt.datetime(2026, 3, 29, 12, 0, tzinfo=UTC)) -> DataFrame:
    """Price change over the last day, 30 days, 365 days and year to date, per asset.

    One aggregate with conditional ``max_by`` per cut-off.  Resent copies carry
    the same price, so no dedupe shuffle is needed.
    """
    t = usable_ticks(read_table(spark, root, "ticks"))
    as_of_c = F.lit(as_of).cast("timestamp")
    t = t.filter(F.col("ts") <= as_of_c)
    cuts = {
        "day": as_of - dt.timedelta(days=1),
        "month": as_of - dt.timedelta(days=30),
        "year": as_of - dt.timedelta(days=365),
        "ytd": dt.datetime(as_of.year, 1, 1, tzinfo=UTC),
    }
    order = F.struct("ts", "tick_id")
    aggs = [F.max_by("price", order).alias("last_price")]
    for name, cut in cuts.items():
        cond = F.col("ts") <= F.lit(cut).cast("timestamp")
        aggs.append(F.max_by("price", F.when(cond, order)).alias(f"ref_{name}"))
    g = t.groupBy("active_id").agg(*aggs)
    return g.select(
        "active_id", "last_price",
        *[(F.try_divide(F.col("last_price"), F.col(f"ref_{n}")) - 1).alias(f"chg_{n}") for n in cuts],
    )


def tick_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrival lag statistics per asset, to size the streaming lateness allowance."""
    t = read_table(spark, root, "ticks")
    t = distinct_ticks(t)
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1000)).cast("long")
    t = t.withColumn("lag", lag)
    return t.groupBy("active_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("lag") > 30000).alias("late_30s"),
        F.count_if(F.col("lag") > 600000).alias("late_10m"),
        F.max("lag").alias("max_lag_ms"),
        F.count_if(F.col("lag") < 0).alias("negative"),
    )


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily 1st, 50th and 99th percentile of tick prices per asset, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group (accuracy 10000
    gives rank error at most n/10000), returns actual values, and merges
    partially on the map side, so a hot asset does not sit in one task.
    """
    t = distinct_ticks(usable_ticks(read_table(spark, root, "ticks"))).withColumn("day", F.to_date("ts"))
    q = F.percentile_approx("price", [0.01, 0.5, 0.99], 10000)
    g = t.groupBy("active_id", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("active_id", "day", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p99"))
