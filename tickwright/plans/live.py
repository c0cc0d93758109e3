"""Live-state jobs: candle buffers and streamed candles in batch form, and streams that are run to their end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.plans.message_log import candle_updates
from tickwright.session import shared_dir
from tickwright.sources.messages import messages
from tickwright.sources.tables import read_table, stream_path
from tickwright.streaming import alerts, live_caches, live_features
from tickwright.streaming.candle_buffer import buffer_batch
from tickwright.streaming.state_tables import StateTables
from tickwright.streaming.tick_stream import closed_bars_batch, read_tick_stream


def candle_buffer(spark: SparkSession, root: str, capacity: int = 100) -> DataFrame:
    """Final bounded buffers of recent bars per asset and bar size from candle update messages."""
    updates = candle_updates(messages(read_table(spark, root, "ws_messages"), ["candle-generated"]))
    return buffer_batch(updates, capacity)


def stream_candles(spark: SparkSession, root: str, timeframe: int = 60, lateness_s: int = 600) -> DataFrame:
    """The closed bars the live tick stream emits, once the stream has been read to its end."""
    return closed_bars_batch(read_table(spark, root, "ticks"), timeframe, lateness_s)


def price_alert_firings(spark: SparkSession, root: str) -> DataFrame:
    """Each one-shot price alert fired at the first tick that touches or crosses its level."""
    fired = alerts.fire_alerts(read_table(spark, root, "ticks"), read_table(spark, root, "price_alerts"))
    return fired.select("alert_id", "active_id", "fired_at", "tick_id", "price")


def price_alert_stream(spark: SparkSession, root: str, lateness_s: int = 600) -> DataFrame:
    """Price alerts fired by the tick stream, read to its end; ticks that come too late do not count."""
    path, known = shared_dir(spark, "price-alerts"), read_table(spark, root, "price_alerts")
    alerts.run_alerts(read_tick_stream(spark, stream_path(root, "ticks")), known, path, f"{path}/checkpoint", lateness_s)
    return alerts.read_fired(StateTables(spark, path), known)


def live_feature_stream(spark: SparkSession, root: str, timeframe: int = 60, lateness_s: int = 600) -> DataFrame:
    """Technical features of every bar that closed in the tick stream, read to its end."""
    path = shared_dir(spark, "live-features")
    live_features.run_features(read_tick_stream(spark, stream_path(root, "ticks")), path, f"{path}/checkpoint", timeframe, lateness_s)
    return live_features.read_features(StateTables(spark, path), timeframe)


def live_state_store(spark: SparkSession, root: str) -> DataFrame:
    """The newest candle, quotes, mood and top assets per key, as the message stream leaves them."""
    path = shared_dir(spark, "live-state")
    live_caches.run_caches(spark, stream_path(root, "ws_messages"), path, f"{path}/checkpoint", read_table(spark, root, "instrument_catalog"))
    return live_caches.read_caches(spark, path)


def quote_cache_stream(spark: SparkSession, root: str) -> DataFrame:
    """The newest whole quote message per asset and period, one row per symbol, as the message stream leaves it."""
    path = shared_dir(spark, "quote-cache")
    live_caches.run_caches(spark, stream_path(root, "ws_messages"), path, f"{path}/checkpoint", names=["instrument-quotes-generated"])
    return live_caches.cached_quotes(live_caches.read_caches(spark, path))
