"""Candle history: fetched feed pages merged into the stored history.

Feed pages overlap and may be fetched twice; the newest bar of a fetch may
still be forming.  Stored rows come back from a CSV export with several
time formats.  The merge keeps one row per ``(symbol, timeframe, ts)``, and
a stored row always beats a fetched one, so merging the same feed again is
a no-op.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.names import norm_symbol
from tickwright.functions.timecols import epoch_fraction
from tickwright.operators.catalog import asset_names

KEY = ["symbol", "timeframe", "ts"]
CANDLE_COLUMNS = ["symbol", "timeframe", "ts", "open", "high", "low", "close", "volume"]

# Accepted textual bar times: 'yyyy-MM-dd HH:mm:ss+00:00', 'yyyy-MM-ddTHH:mm:ssZ', 'yyyy-MM-dd HH:mm:ss'.
_BAR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\+00:00)?|T\d{2}:\d{2}:\d{2}Z)$"


@dataclass
class HistoryMerge:
    """Merged candles plus the side outputs of the merge."""

    candles: DataFrame
    quarantine: DataFrame
    forming: Observation


def parse_bar_time(text) -> Column:
    """Parse the three accepted bar-time forms as UTC; anything else gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    core = F.regexp_replace(F.substring(t, 1, 19), "T", " ")
    return F.when(t.rlike(_BAR_TIME_PATTERN), F.try_to_timestamp(core, F.lit("yyyy-MM-dd HH:mm:ss")))


def is_forming(end_epoch: str = "end_epoch", received_at: str = "received_at") -> Column:
    """A fetched bar still forms when it ends after the moment its page arrived."""
    return F.col(end_epoch) > epoch_fraction(received_at)


def feed_bars(feed: DataFrame, catalog: DataFrame, forming: Observation | None = None) -> DataFrame:
    """Closed feed bars, one per ``(symbol, timeframe, ts)``.

    The earliest arrival wins, then the lower page, then the smaller request id.
    """
    if forming is not None:
        feed = feed.observe(forming, F.count_if(is_forming()).alias("forming_dropped"), F.count(F.lit(1)).alias("feed_rows"))
    names = asset_names(catalog)
    f = feed.filter(~is_forming()).join(names, "active_id", "left")
    f = f.select(
        norm_symbol("asset_name").alias("symbol"),
        F.col("size").alias("timeframe"),
        F.timestamp_seconds("start_epoch").alias("ts"),
        "received_at", "page", "request_id",
        "open", F.col("max").alias("high"), F.col("min").alias("low"), "close", "volume",
    )
    best = F.min(F.struct("received_at", "page", "request_id", "open", "high", "low", "close", "volume"))
    g = f.groupBy(*KEY).agg(best.alias("_w"))
    return g.select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")])


def stored_bars(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows with a parsed time, one per key (earliest save wins), and the quarantine."""
    s = stored.withColumn("ts", parse_bar_time("bar_time")).withColumn("symbol", norm_symbol("symbol"))
    quarantine = s.filter(F.col("ts").isNull()).select(
        "symbol", "timeframe", "bar_time", "saved_at", F.lit("unparseable bar_time").alias("reason"))
    ok = s.filter(F.col("ts").isNotNull())
    best = F.min(F.struct("saved_at", "open", "high", "low", "close", "volume"))
    g = ok.groupBy(*KEY).agg(best.alias("_w"))
    bars = g.select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")])
    return bars, quarantine


def merge_history(old: DataFrame, new: DataFrame, prefer: str = "stored") -> DataFrame:
    """Union of two deduplicated candle tables; on a shared key ``prefer`` decides."""
    if prefer == "stored":
        keep, add = old, new
    else:
        keep, add = new, old
    return keep.select(*CANDLE_COLUMNS).unionByName(add.join(keep.select(*KEY), KEY, "left_anti").select(*CANDLE_COLUMNS))


def extract_history(feed: DataFrame, stored: DataFrame, catalog: DataFrame) -> HistoryMerge:
    """Closed, deduplicated feed bars merged into the stored history (stored rows win)."""
    forming = Observation("forming")
    fb = feed_bars(feed, catalog, forming)
    sb, quarantine = stored_bars(stored)
    return HistoryMerge(merge_history(sb, fb), quarantine, forming)


def write_history(candles: DataFrame, root: str, version: str | None = None) -> str:
    """Store the merged history as a new version below ``root``; the newest version is the table.

    Each write goes to a fresh ``version=`` folder, sorted by time within
    each series, so the merge can read the current table while replacing it
    and no earlier version is deleted.
    """
    version = version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
    ordered = candles.select(*CANDLE_COLUMNS).repartition("symbol", "timeframe") \
        .sortWithinPartitions("symbol", "timeframe", "ts")
    ordered.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/version={version}")
    return version


def newest_version(df: DataFrame) -> DataFrame:
    """Rows of the newest ``version`` of a table partitioned by it.

    The version is looked up first, so the scan opens its files alone.
    """
    return df.filter(F.col("version") == F.lit(df.agg(F.max("version")).first()[0]))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored version of the candle history."""
    return newest_version(spark.read.option("basePath", root).parquet(root)).select(*CANDLE_COLUMNS)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV export with a header, in the table's column order, time-ordered per series."""
    df.repartition("symbol", "timeframe").sortWithinPartitions("symbol", "timeframe", "ts") \
        .write.mode("errorifexists").option("header", True).csv(path)


# Candidate names of the bar-time column, in the order they are tried.
TIME_COLUMNS = ["from", "datetime", "timestamp", "time"]


def resolve_time(df: DataFrame, out: str = "ts") -> DataFrame:
    """Add ``out`` from the first present time column; fail when none is present.

    Numbers are epoch seconds; text is parsed in the accepted bar-time forms
    (and ISO timestamps); anything unparseable becomes NULL.
    """
    present = [c for c in TIME_COLUMNS if c in df.columns]
    if not present:
        raise ValueError(f"no time column among {TIME_COLUMNS}")
    src = present[0]
    dtype = dict(df.dtypes)[src]
    c = F.col(f"`{src}`")
    if dtype in ("bigint", "int", "double", "float", "smallint", "decimal"):
        ts = F.timestamp_seconds(c.cast("long"))
    elif dtype.startswith("timestamp"):
        ts = c.cast("timestamp")
    else:
        ts = F.coalesce(parse_bar_time(c), F.try_to_timestamp(c))
    return df.withColumn(out, ts)


def read_candles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stored candle history exported as CSV with a header, read with the declared schema."""
    from tickwright.schemas import STORED_CANDLES
    return spark.read.schema(STORED_CANDLES).option("header", True).option("mode", "PERMISSIVE").csv(path)
