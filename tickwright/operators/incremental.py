"""Append new bars to a feature set without recomputing its history.

Every rolling feature looks back at most 200 rows, so per series the state
is the last 199 stored rows plus the last EMA values.  New rows are computed
over that context with the EMAs continued from the stored values; the last
stored row only gains its ``next_close``.  The result equals a full rebuild
row for row, and applying the same bars twice changes nothing because bars
already in the feature set are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.ema import DEFAULT_SPANS, add_ema
from tickwright.operators.features import FEATURE_COLUMNS, add_features

SERIES = ["symbol", "timeframe"]
CONTEXT_ROWS = 199
CANDLE = ["symbol", "timeframe", "ts", "open", "high", "low", "close", "volume"]


def feature_state(features: DataFrame, context_rows: int = CONTEXT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Per-series state: the last ``context_rows`` candle rows and the last EMA values."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("ts").desc())
    ranked = features.withColumn("_back", F.row_number().over(w))
    context = ranked.filter(F.col("_back") <= context_rows).select(*CANDLE, "_back")
    seeds = ranked.filter(F.col("_back") == 1).select(
        *SERIES, F.col("ts").alias("_last_ts"), *[F.col(f"ema_{p}").alias(f"seed_{p}") for p in DEFAULT_SPANS])
    return context, seeds


def _changes(features: DataFrame, new_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last stored row of each extended series with the close that follows it, and the new feature rows."""
    context, seeds = feature_state(features)
    fresh = new_bars.select(*CANDLE).join(features.select(*SERIES, "ts"), SERIES + ["ts"], "left_anti")
    # Only bars after a series' last stored row extend it; a brand-new series starts from scratch.
    fresh = fresh.join(seeds.select(*SERIES, "_last_ts"), SERIES, "left").filter(
        F.col("_last_ts").isNull() | (F.col("ts") > F.col("_last_ts"))).drop("_last_ts")
    window_rows = context.drop("_back").withColumn("_new", F.lit(False)).unionByName(
        fresh.withColumn("_new", F.lit(True)))
    computed = add_features(window_rows, with_ema=False)
    new_rows = computed.filter(F.col("_new")).drop("_new")
    new_rows = add_ema(new_rows, SERIES, "timeframe", DEFAULT_SPANS, seed=seeds)
    first_new = fresh.groupBy(*SERIES).agg(F.min_by("close", "ts").alias("_next"))
    ends = seeds.select(*SERIES, F.col("_last_ts").alias("ts")).join(first_new, SERIES)
    return ends, new_rows.select(*FEATURE_COLUMNS)


def new_feature_rows(recent: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Feature rows of the bars after those in ``recent``, which holds the last feature rows of each series."""
    return _changes(recent, new_bars)[1]


def _continued(features: DataFrame, ends: DataFrame, how: str) -> DataFrame:
    """Stored rows, the last of each extended series with its ``next_close``."""
    return features.join(ends, SERIES + ["ts"], how).withColumn(
        "next_close", F.coalesce("next_close", "_next")).select(*FEATURE_COLUMNS)


def update_features(features: DataFrame, new_bars: DataFrame) -> DataFrame:
    """The feature table after appending ``new_bars`` (candle rows) to ``features``."""
    ends, new_rows = _changes(features, new_bars)
    return _continued(features, ends, "left").unionByName(new_rows)


def changed_rows(features: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Only the rows an update writes: the last stored row of each extended series and the new rows."""
    ends, new_rows = _changes(features, new_bars)
    return _continued(features, ends, "inner").unionByName(new_rows)
