"""Technical features of candle series (the 34-column feature table).

Every rolling feature counts rows, not time: ``w(n)`` is the current row and
the ``n - 1`` before it, with partial windows at the start of a series.
All features on one ordering share a single Window node, so the series is
shuffled and sorted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.ema import DEFAULT_SPANS, add_ema

SERIES = ("symbol", "timeframe")
SMA_PERIODS = DEFAULT_SPANS

FEATURE_COLUMNS = [
    "symbol", "timeframe", "ts", "open", "high", "low", "close", "volume",
    "buy_pressure", "sell_pressure",
    "sma_5", "ema_5", "sma_10", "ema_10", "sma_20", "ema_20", "sma_50", "ema_50",
    "sma_100", "ema_100", "sma_200", "ema_200",
    "resistance", "support", "dist_resistance", "dist_support",
    "close_diff", "rsi_14", "volume_avg_5", "volume_avg_20", "next_close",
    "hour", "minute", "weekday", "ret", "volatility",
]


def series_window(keys: Sequence[str], order: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def last_n(keys: Sequence[str], n: int, order: str = "ts") -> Window:
    return series_window(keys, order).rowsBetween(1 - n, 0)


def rsi(diff: Column, keys: Sequence[str], n: int = 14, order: str = "ts") -> Column:
    """Simple-mean RSI: ``100 u / (u + d)`` over the non-null diffs of the last ``n`` rows.

    NULL on the first row (no diff) and when the frame is flat (``u + d = 0``).
    """
    w = last_n(keys, n, order)
    gain = F.when(diff.isNotNull(), F.greatest(diff, F.lit(0.0)))
    loss = F.when(diff.isNotNull(), F.greatest(-diff, F.lit(0.0)))
    u = F.avg(gain).over(w)
    d = F.avg(loss).over(w)
    return F.try_divide(F.lit(100.0) * u, u + d)


def indicator_slice(bars: DataFrame, keys: Sequence[str] = ("active_id",), order: str = "ts") -> DataFrame:
    """Candles plus ``sma_20``, ``close_diff``, ``rsi_14`` and ``next_close``."""
    w = series_window(keys, order)
    diff = F.col("close") - F.lag("close").over(w)
    return (
        bars.withColumn("sma_20", F.avg("close").over(last_n(keys, 20, order)))
        .withColumn("close_diff", diff)
        .withColumn("rsi_14", rsi(F.col("close_diff"), keys, 14, order))
        .withColumn("next_close", F.lead("close").over(w))
    )


def add_features(candles: DataFrame, keys: Sequence[str] = SERIES, order: str = "ts",
                 bar_seconds="timeframe", with_ema: bool = True) -> DataFrame:
    """Add the 28 derived columns to a candle table keyed by ``keys`` + ``order``."""
    keys = list(keys)
    w = series_window(keys, order)
    close = F.col("close")
    df = candles
    if with_ema:
        # First, on the candle columns only: the EMA summary branch then re-reads
        # just the candles, not the other feature windows.
        df = add_ema(df, keys, bar_seconds, DEFAULT_SPANS, value="close", order=order)
    df = df.withColumn("_cf", F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cols = {
        "buy_pressure": F.col("high") - close,
        "sell_pressure": close - F.col("low"),
        "resistance": F.max("high").over(last_n(keys, 20, order)),
        "support": F.min("low").over(last_n(keys, 20, order)),
        "close_diff": close - F.lag("close").over(w),
        "volume_avg_5": F.avg("volume").over(last_n(keys, 5, order)),
        "volume_avg_20": F.avg("volume").over(last_n(keys, 20, order)),
        "next_close": F.lead("close").over(w),
        "_pcf": F.lag("_cf").over(w),
    }
    for p in SMA_PERIODS:
        cols[f"sma_{p}"] = F.avg("close").over(last_n(keys, p, order))
    df = df.withColumns(cols)
    # Return on closes carried forward: 0 on the first row and for 0/0, NULL
    # when the previous close is 0 and the current one is not (infinite).
    prev, cur = F.col("_pcf"), F.col("_cf")
    ret = (
        F.when(prev.isNull(), F.lit(0.0))
        .when((prev == 0) & (cur != 0), F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.try_divide(cur, prev) - F.lit(1.0), F.lit(0.0)))
    )
    df = df.withColumns({
        "rsi_14": rsi(F.col("close_diff"), keys, 14, order),
        "dist_resistance": F.col("resistance") - close,
        "dist_support": close - F.col("support"),
        "hour": F.hour(order).cast("int"),
        "minute": F.minute(order).cast("int"),
        "weekday": F.weekday(order).cast("int"),
        "ret": ret,
    })
    df = df.withColumn("volatility", F.coalesce(F.stddev_samp("ret").over(last_n(keys, 10, order)), F.lit(0.0)))
    return df.drop("_cf", "_pcf")


def build_features(candles: DataFrame) -> DataFrame:
    """The 34-column feature table in its documented column order.

    Fails early when the time column or the close is missing.
    """
    for required in ("ts", "close"):
        if required not in candles.columns:
            raise ValueError(f"candle table lacks required column {required!r}")
    return add_features(candles).select(*FEATURE_COLUMNS)
