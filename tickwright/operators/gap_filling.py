"""Close holes in a candle history with bars rebuilt from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.names import norm_symbol
from tickwright.functions.timecols import epoch_fraction
from tickwright.operators.catalog import asset_names, open_by_schedule, with_snapshot
from tickwright.operators.history import CANDLE_COLUMNS, KEY
from tickwright.operators.ticks import to_sized_candles

SERIES = ["symbol", "timeframe"]


def with_closed_reason(ticks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``reason``: why a tick's asset counts as closed at its time, or NULL when it was open."""
    digital = catalog.filter(F.col("catalog") == "digital").select("snapshot_at", "active_id", "schedule", F.lit(True).alias("_listed"))
    listed = with_snapshot(ticks, catalog, "ts").join(F.broadcast(digital), ["snapshot_at", "active_id"], "left")
    is_open = open_by_schedule("schedule", epoch_fraction("ts"))
    reason = F.when(F.col("_listed").isNull(), "no_listing").when(~is_open, "outside_schedule")
    return listed.select(*ticks.columns, reason.alias("reason"))


def history_gaps(history: DataFrame) -> DataFrame:
    """Every hole between consecutive bars of a series, with the number of missing bars."""
    h = history.select(*KEY).withColumn("_prev", F.lag("ts").over(Window.partitionBy(*SERIES).orderBy("ts")))
    step = F.unix_seconds("ts") - F.unix_seconds("_prev")
    return h.filter(step > F.col("timeframe")).select(
        *SERIES,
        F.timestamp_seconds(F.unix_seconds("_prev") + F.col("timeframe")).alias("gap_start"),
        F.col("ts").alias("gap_end"),
        F.floor(step / F.col("timeframe") - 1).cast("long").alias("missing_bars"),
    )


def series_ticks(ticks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ticks in trading hours under the symbol of their series; assets of one name are pooled.

    Ticks of assets that no catalog names are left out.
    """
    names = asset_names(catalog).select("active_id", norm_symbol("asset_name").alias("symbol"))
    open_ticks = with_closed_reason(ticks.select("tick_id", "active_id", "ts", "price", "qty"), catalog)
    open_ticks = open_ticks.filter("reason is null or reason <> 'outside_schedule'")
    return open_ticks.join(F.broadcast(names), "active_id").select("tick_id", "symbol", "ts", "price", "qty")


def fill_gaps(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """The history, source ``history``, and the tick bars that fit into its gaps, source ``ticks``.

    ``ticks`` carry the symbol of their series.  A tick bar is added when it
    starts at or after the end of the bar before it and ends by the start of
    the bar after it.  Nothing goes before a series' first or after its last
    bar, intervals without ticks stay missing, and filling the result again
    adds nothing.  One pass over the bars of both kinds in time order finds
    the neighbours, so no gap is expanded into the bars it lacks.
    """
    sizes = history.filter("timeframe >= 1").select("symbol", F.col("timeframe").alias("size"))
    bars = to_sized_candles(ticks, sizes, key="symbol").withColumnRenamed("size", "timeframe")
    both = history.select(*CANDLE_COLUMNS, F.lit("history").alias("source")).unionByName(
        bars.withColumn("volume", F.col("volume").cast("double")).select(*CANDLE_COLUMNS, F.lit("ticks").alias("source")))
    known = F.when(F.col("source") == "history", F.unix_micros("ts"))
    # Both run from an end of the series, as a frame that reaches ahead to its end is gone through again for every row.
    series = Window.partitionBy(*SERIES)
    before = F.max(known).over(series.orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(known).over(series.orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    length, start = F.col("timeframe") * F.lit(1_000_000).cast("long"), F.unix_micros("ts")
    fits = (F.col("_before") + length <= start) & (start + length <= F.col("_after"))
    return both.withColumn("_before", before).withColumn("_after", after).filter(
        (F.col("source") == "history") | fits).drop("_before", "_after")


def added_bars(filled: DataFrame) -> DataFrame:
    """How many bars each series had, and how many were added from ticks."""
    return filled.groupBy(*SERIES).agg(F.count_if(F.col("source") == "history").alias("bars"),
                                       F.count_if(F.col("source") == "ticks").alias("added"))
