"""Tick cleaning and tick-to-candle aggregation.

Resent ticks are exact copies that share ``tick_id``.  Open, high, low and
close do not change under exact copies, but volume and tick counts do.
Copies are removed by hashing on ``tick_id`` (with a map-side partial
dedupe), which spreads evenly however skewed the assets are; the bar
aggregate then runs with map-side partial aggregation, so the one asset
that holds a tenth of all ticks never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.names import norm_symbol
from tickwright.functions.timecols import bucket_start_micros

# The nineteen bar sizes (seconds) the broker serves, from one second to thirty days.
BROKER_SIZES = (1, 5, 10, 15, 30, 60, 120, 300, 600, 900, 1800, 3600, 7200, 14400, 28800,
                43200, 86400, 604800, 2592000)
_HOUR = 3600


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a positive price (NULL and NaN are already NULL on read) and a clean symbol."""
    return ticks.filter(F.col("price") > 0).withColumn("symbol_norm", norm_symbol("symbol"))


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``tick_id`` (resent copies are identical rows)."""
    return ticks.dropDuplicates(["tick_id"])


def _ohlc_aggs(volume_type: str = "long"):
    order = F.struct(F.col("ts"), F.col("tick_id"))
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").cast(volume_type).alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    ]


def asset_symbols(clean_ticks: DataFrame, key: str = "active_id") -> DataFrame:
    """Most frequent clean symbol per asset, ties to the smallest text."""
    counts = clean_ticks.groupBy(key, "symbol_norm").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(
        F.min_by("symbol_norm", F.struct((-F.col("_n")).alias("n"), F.col("symbol_norm").alias("s"))).alias("symbol")
    )


def to_candles(ticks: DataFrame, timeframe: int = 300, key: str = "active_id",
               with_symbol: bool = True) -> DataFrame:
    """OHLCV bars per asset and ``timeframe``-second bucket of event time.

    Open is the earliest tick (ties: smaller tick id), close the latest (ties:
    larger tick id); volume sums non-null quantities and is NULL when all are.
    """
    t = distinct_ticks(usable_ticks(ticks)).withColumn("_bucket", bucket_start_micros("ts", timeframe))
    bars = (
        t.groupBy(key, "_bucket").agg(*_ohlc_aggs())
        .withColumn("ts", F.timestamp_micros("_bucket"))
        .withColumn("timeframe", F.lit(timeframe).cast("int"))
        .drop("_bucket")
    )
    cols = [key, "timeframe", "ts", "open", "high", "low", "close", "volume", "ticks"]
    if with_symbol:
        bars = bars.join(asset_symbols(t, key), key, "left")
        cols.insert(1, "symbol")
    return bars.select(*cols)


def to_multi_candles(ticks: DataFrame, sizes: Sequence[int] = BROKER_SIZES, key: str = "active_id",
                     offset_s: int = 0) -> DataFrame:
    """Bars for many sizes at once: one pass to one-second bars, then a roll-up.

    Bucket start is ``epoch - epoch mod size``, so weekly bars start on a
    Thursday (the epoch's weekday); ``offset_s`` shifts every bucket edge
    (``4 * 86400`` makes weeks start on Monday).  The roll-up orders by
    whole-second bar starts, which are unique per asset, so it plans as a
    hash aggregate.

    Ticks are dealt by asset and hour once.  Bars that lie within an hour are
    built where their ticks are; bars of whole hours come from hourly bars.
    """
    second = F.unix_seconds("ts")
    t = distinct_ticks(usable_ticks(ticks)).select(
        key, "ts", "tick_id", "price", "qty", second.alias("_s"),
        (second - F.pmod(second - F.lit(offset_s), F.lit(_HOUR))).alias("_hour")).repartition(key, "_hour")
    secs = t.groupBy(key, "_hour", "_s").agg(*_ohlc_aggs())
    hours = secs.withColumn("size", F.lit(_HOUR))
    hours = _roll_up(hours, key, offset_s, "_hour").withColumn("_s", F.unix_seconds("ts")).drop("size", "ts")
    inside = [s for s in sizes if _HOUR % s == 0]
    whole = [s for s in sizes if s % _HOUR == 0 and s not in inside]
    others = [s for s in sizes if s not in inside and s not in whole]
    parts = [_roll_up(bars.withColumn("size", F.explode(F.array(*[F.lit(int(s)) for s in some]))), key, offset_s, *within)
             for bars, some, within in ((secs, inside, ("_hour",)), (hours, whole, ()), (secs, others, ())) if some]
    return reduce(DataFrame.unionAll, parts)


def to_sized_candles(ticks: DataFrame, sizes: DataFrame, key: str = "active_id") -> DataFrame:
    """Bars for the ``(key, size)`` pairs listed in ``sizes`` (a small table), rolled up from seconds."""
    secs = to_candles(ticks, 1, key, with_symbol=False).withColumn("_s", F.unix_seconds("ts"))
    exploded = secs.select(key, "_s", "open", "high", "low", "close", "volume", "ticks").join(
        sizes.select(key, "size").distinct(), key, "inner")
    return _roll_up(exploded, key)


def _roll_up(exploded: DataFrame, key: str, offset_s: int = 0, *within: str) -> DataFrame:
    """Bars of each row's ``size``; ``within`` names columns that are constant in a bar and by which the rows are dealt."""
    shifted = F.col("_s") - F.lit(offset_s)
    exploded = exploded.withColumn("_b", F.col("_s") - F.pmod(shifted, F.col("size").cast("long")))
    out = exploded.groupBy(key, *within, "size", "_b").agg(
        F.min_by("open", "_s").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_s").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.sum("ticks").cast("long").alias("ticks"),
    )
    return out.select(key, F.col("size").cast("int").alias("size"), F.timestamp_seconds("_b").alias("ts"),
                      "open", "high", "low", "close", "volume", "ticks")
