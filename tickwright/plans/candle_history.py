"""Jobs over the candle history: merge, requests served from the table, audits, features."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.operators.features import FEATURE_COLUMNS, build_features
from tickwright.operators.gap_filling import fill_gaps, history_gaps, series_ticks
from tickwright.operators.history import extract_history, is_forming
from tickwright.operators.incremental import update_features
from tickwright.operators.ticks import to_sized_candles
from tickwright.session import cut_lineage
from tickwright.sources.tables import read_table

UTC = dt.timezone.utc
SERIES = ["symbol", "timeframe"]
OHLCV = ["open", "high", "low", "close", "volume"]


def candle_history(spark: SparkSession, root: str) -> DataFrame:
    """The merged candle history of ``extract_candle_history``."""
    return extract_history(read_table(spark, root, "feed_candles"), read_table(spark, root, "stored_candles"),
                           read_table(spark, root, "instrument_catalog")).candles


def extract_candle_history(spark: SparkSession, root: str) -> DataFrame:
    """Closed, deduplicated fetched bars merged into the stored history, stored rows winning."""
    return candle_history(spark, root)


def last_candles(spark: SparkSession, root: str, count: int = 100,
                 end: dt.datetime = dt.datetime(2026, 3, 29, tzinfo=UTC),
                 symbols: Sequence[str] | None = None) -> DataFrame:
    """Newest ``count`` bars at or before ``end`` per series (a history request served from the table).

    The rank filter over a descending window is planned as a window group
    limit, so each task keeps only ``count`` rows per series.
    """
    h = candle_history(spark, root).filter(F.col("ts") <= F.lit(end).cast("timestamp"))
    if symbols is not None:
        wanted = [s.strip().upper() for s in symbols]
        h = h.filter(F.col("symbol").isin(wanted))
    w = Window.partitionBy(*SERIES).orderBy(F.col("ts").desc())
    out = h.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= count)
    return out.select(*SERIES, "ts", F.col("n").cast("int"), *OHLCV)


def edge_candles(spark: SparkSession, root: str) -> DataFrame:
    """First, second and latest bar of every series.

    Two rank filters (two oldest, one newest) plan as window group limits,
    so each task keeps at most three bars per series before the exchange.
    """
    h = candle_history(spark, root)
    up = h.withColumn("_rn", F.row_number().over(Window.partitionBy(*SERIES).orderBy("ts"))).filter(F.col("_rn") <= 2)
    first_two = up.select(*SERIES, F.when(F.col("_rn") == 1, "first").otherwise("second").alias("edge"), "ts", *OHLCV)
    down = h.withColumn("_rn", F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("ts").desc()))) \
        .filter(F.col("_rn") == 1)
    last = down.select(*SERIES, F.lit("last").alias("edge"), "ts", *OHLCV)
    return first_two.unionByName(last)


def candle_colour(spark: SparkSession, root: str) -> DataFrame:
    """Count green (open < close), red (open > close) and uncoloured bars per series."""
    h = candle_history(spark, root)
    colour = F.when(F.col("open") < F.col("close"), "green").when(F.col("open") > F.col("close"), "red")
    return h.withColumn("colour", colour).groupBy(*SERIES, "colour").agg(F.count(F.lit(1)).alias("bars"))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Bar count, oldest and newest bar, and the count a gap-free series would have."""
    h = candle_history(spark, root)
    g = h.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("bars"), F.min("ts").alias("first_ts"),
                               F.max("ts").alias("last_ts"))
    span = (F.unix_seconds("last_ts") - F.unix_seconds("first_ts")) / F.col("timeframe") + 1
    return g.withColumn("span_bars", F.floor(span).cast("long"))


def candle_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Every hole between consecutive bars of a series, with the number of missing bars."""
    return history_gaps(candle_history(spark, root))


def fill_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The candle history with its gaps closed, as far as recorded ticks in trading hours reach."""
    ticks = series_ticks(read_table(spark, root, "ticks"), read_table(spark, root, "instrument_catalog"))
    return fill_gaps(candle_history(spark, root), ticks)


def feed_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated, conflicting, forming and volume-less fetched bars per asset and size."""
    f = read_table(spark, root, "feed_candles")
    keys = ["active_id", "size"]
    per_bar_values = f.groupBy(*keys, "start_epoch", "open", "max", "min", "close").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(is_forming()).alias("_forming"),
        F.count_if(F.col("volume").isNull()).alias("_novol"),
    )
    per_bar = per_bar_values.groupBy(*keys, "start_epoch").agg(
        F.sum("_rows").alias("_rows"), F.sum("_forming").alias("_forming"), F.sum("_novol").alias("_novol"),
        F.count(F.lit(1)).alias("_variants"),
    )
    audit = per_bar.groupBy(*keys).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("_variants") > 1).alias("conflicting"),
        F.sum("_forming").cast("long").alias("forming"),
        F.sum("_novol").cast("long").alias("no_volume"),
    )
    requests = f.select(*keys, "request_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))
    out = audit.join(requests, keys, "left")
    return out.select(*keys, "rows", "bars", (F.col("rows") - F.col("bars")).alias("repeated"),
                      "conflicting", "forming", "no_volume", "requests")


def build_feature_set(spark: SparkSession, root: str) -> DataFrame:
    """The 34-column feature table for every candle series."""
    return build_features(candle_history(spark, root))


def latest_features(spark: SparkSession, root: str,
                    as_of: dt.datetime = dt.datetime(2026, 3, 27, tzinfo=UTC)) -> DataFrame:
    """Newest feature row per series at or before ``as_of``, features computed over full history.

    The time filter is applied after the features so it never cuts warm-up rows.
    """
    feats = build_features(candle_history(spark, root))
    cols = ["ts", "close", "sma_20", "ema_20", "ema_200", "rsi_14", "volatility", "next_close"]
    f = feats.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    g = f.groupBy(*SERIES).agg(F.max_by(F.struct(*cols), "ts").alias("_r"))
    return g.select(*SERIES, *[F.col(f"_r.{c}").alias(c) for c in cols])


def incremental_feature_update(spark: SparkSession, root: str,
                               cut: dt.datetime = dt.datetime(2026, 3, 27, 12, tzinfo=UTC)) -> DataFrame:
    """Feature rows after appending the bars from ``cut`` on to the feature set built before it."""
    # The merged history feeds both the old feature set and the new bars: materialise it once.
    h = cut_lineage(candle_history(spark, root))
    cut_c = F.lit(cut).cast("timestamp")
    # The stored feature set: a table in practice, materialised here so the update reads it, not its lineage.
    old = cut_lineage(build_features(h.filter(F.col("ts") < cut_c)))
    new = h.filter(F.col("ts") >= cut_c)
    out = update_features(old, new)
    return out.select(*SERIES, "ts", "close", "sma_200", "ema_200", "rsi_14", "volatility", "next_close")


def feed_vs_tick_candles(spark: SparkSession, root: str) -> DataFrame:
    """Fetched bars reconciled bar by bar with bars rebuilt from recorded ticks."""
    f = read_table(spark, root, "feed_candles").filter(~is_forming())
    best = F.min(F.struct("received_at", "page", "request_id", "close"))
    fb = f.groupBy("active_id", "size", "start_epoch").agg(best.alias("_w")).select(
        "active_id", "size", F.timestamp_seconds("start_epoch").alias("ts"), F.col("_w.close").alias("close_feed"))
    sizes = fb.select("active_id", "size").distinct()
    tb = to_sized_candles(read_table(spark, root, "ticks"), sizes)
    out = fb.join(tb.select("active_id", "size", "ts", F.col("close").alias("close_ticks"), "ticks"),
                  ["active_id", "size", "ts"], "inner")
    return out.select("active_id", "size", "ts", "close_feed", "close_ticks",
                      (F.try_divide(F.col("close_ticks"), F.col("close_feed")) - 1).alias("rel_diff"), "ticks")


__all__ = [
    "FEATURE_COLUMNS", "build_feature_set", "candle_colour", "candle_gap_report", "candle_history",
    "edge_candles", "extract_candle_history", "feed_quality_audit", "feed_vs_tick_candles",
    "fill_history_gaps", "incremental_feature_update", "last_candles", "latest_features", "series_coverage",
]
