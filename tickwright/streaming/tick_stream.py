"""Live candles from the tick stream.

A tick counts only when it arrives at most ``lateness`` after its trade
time; later ticks are dropped (and counted).  Counted ticks are deduplicated
by tick id and aggregated into tumbling event-time bars.  The watermark is
the newest trade time minus ``lateness``; a bar is final once the watermark
passes its end, so append mode emits each closed bar exactly once, and an
update-mode query can serve the forming bar to a live view.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.ticks import to_candles
from tickwright.schemas import TICKS
from tickwright.session import ensure_utc
from tickwright.streaming.log_stream import _committed

BAR_COLUMNS = ["active_id", "ts", "open", "high", "low", "close", "volume", "ticks"]


def read_tick_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tick files at ``path``, in order of arrival."""
    reader = ensure_utc(spark).readStream.schema(TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _lag_ok(lateness_s: int):
    lag_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return lag_us <= F.lit(lateness_s * 1_000_000)


def closed_bars_batch(ticks: DataFrame, timeframe: int = 60, lateness_s: int = 600) -> DataFrame:
    """The bars the stream ends with, computed over a finished table of ticks."""
    counted = ticks.filter(_lag_ok(lateness_s))
    return to_candles(counted, timeframe, with_symbol=False).select(*BAR_COLUMNS)


def late_tick_count(ticks: DataFrame, lateness_s: int = 600) -> DataFrame:
    """Ticks dropped for arriving more than ``lateness`` after their trade time."""
    return ticks.dropDuplicates(["tick_id"]).agg(F.count_if(~_lag_ok(lateness_s)).alias("late_dropped"))


def bars_stream(ticks: DataFrame, timeframe: int = 60, lateness_s: int = 600) -> DataFrame:
    """Streaming bars: use append mode for closed bars only, update mode for the forming bar."""
    t = ticks.filter(_lag_ok(lateness_s) & ~F.isnan("price") & (F.col("price") > 0))
    t = t.withWatermark("ts", f"{lateness_s} seconds").dropDuplicatesWithinWatermark(["tick_id"])
    order = F.struct("ts", "tick_id")
    g = t.groupBy("active_id", F.window("ts", f"{timeframe} seconds").alias("w")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("qty").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("ticks"))
    return g.select("active_id", F.col("w.start").alias("ts"), "open", "high", "low", "close", "volume", "ticks")


def append_missing_bars(bars: DataFrame, closed_path: str) -> None:
    """Add the bars to the Parquet table ``closed_path`` that it does not hold yet.

    Only the keys of the written bars are read.  ``bars`` is used once, as a
    micro-batch with state allows.
    """
    spark, key = bars.sparkSession, ["active_id", "ts"]
    if _committed(spark, os.path.join(closed_path, "*.parquet")):
        written = spark.read.schema(bars.schema).parquet(closed_path).select(*key)
        bars = bars.join(written, key, "left_anti").select(*bars.columns)
    bars.write.mode("append").parquet(closed_path)


def run_bar_streams(ticks_stream: DataFrame, closed_path: str, live_view: str, checkpoint_root: str,
                    timeframe: int = 60, lateness_s: int = 600, available_now: bool = True,
                    finished_ticks: DataFrame | None = None):
    """Start the two bar queries over one tick stream.

    Closed bars go to ``closed_path`` in append mode: each is written once,
    after the watermark passes its end.  The forming bars are kept in the
    in-memory table ``live_view`` in update mode for a live display.
    The watermark never passes the last bars of a stream.  When an
    ``available_now`` run is the end of the stream, pass all its ticks as the
    table ``finished_ticks``, and the bars still missing are written as well.
    Returns both queries.
    """
    if finished_ticks is not None and not available_now:
        raise ValueError("finished_ticks needs available_now: a stream that goes on has no last bars")
    if _committed(ticks_stream.sparkSession, os.path.join(closed_path, "_spark_metadata")):
        raise ValueError(f"{closed_path} belongs to a streaming file sink, whose readers would not see new bars; name a new folder")
    bars = bars_stream(ticks_stream, timeframe, lateness_s)
    trig = {"availableNow": True} if available_now else {"processingTime": "5 seconds"}
    closed = bars.writeStream.outputMode("append") \
        .foreachBatch(lambda batch, _: append_missing_bars(batch, closed_path)) \
        .option("checkpointLocation", os.path.join(checkpoint_root, "closed")).trigger(**trig).start()
    live = bars.writeStream.outputMode("update").format("memory").queryName(live_view) \
        .option("checkpointLocation", os.path.join(checkpoint_root, "live")).trigger(**trig).start()
    if available_now:
        closed.awaitTermination()
        live.awaitTermination()
    if finished_ticks is not None:
        append_missing_bars(closed_bars_batch(finished_ticks, timeframe, lateness_s), closed_path)
    return closed, live
