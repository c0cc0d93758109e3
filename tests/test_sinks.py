"""Round trips through the sinks: feature sets, the stored history, routed messages."""

from __future__ import annotations

import os

import pandas as pd
from tickwright.operators.history import read_history, write_history
from tickwright.plans.candle_history import build_feature_set, candle_history


def test_history_versions_round_trip_and_merge_again_changes_nothing(spark, sf001, tmp_path):
    from tickwright.operators.history import merge_history
    h = candle_history(spark, sf001)
    target = str(tmp_path / "history")
    write_history(h, target, version="1")
    first = read_history(spark, target).toPandas()
    write_history(merge_history(read_history(spark, target), h), target, version="2")
    second = read_history(spark, target).toPandas()
    key = ["symbol", "timeframe", "ts"]
    pd.testing.assert_frame_equal(first.sort_values(key).reset_index(drop=True),
                                  second.sort_values(key).reset_index(drop=True))
    assert len(first) == h.count()


def test_csv_history_and_time_resolution(spark, tmp_path):
    import datetime as dt
    from tickwright.operators.history import read_candles_csv, resolve_time
    # Made-up stored rows in the text forms a CSV export carries, including unparseable ones.
    rows = [("aaa ", 60, "2026-03-17 13:00:00+00:00", 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2026, 3, 18)),
            ("AAA", 60, "2026-03-17T13:01:00Z", 1.0, 1.0, 1.0, 1.0, None, dt.datetime(2026, 3, 18)),
            ("AAA", 60, "NaT", 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2026, 3, 18))]
    from tickwright.schemas import STORED_CANDLES
    path = str(tmp_path / "hist_csv")
    spark.createDataFrame(rows, STORED_CANDLES).write.option("header", True).csv(path)
    back = read_candles_csv(spark, path)
    assert back.schema == STORED_CANDLES and back.count() == 3
    parsed = resolve_time(back.withColumnRenamed("bar_time", "datetime")).orderBy("ts").collect()
    assert [r["ts"] is None for r in parsed].count(True) == 1
    epochs = spark.createDataFrame([(1773752400,)], "`from` long")
    assert resolve_time(epochs).first()["ts"].timestamp() == 1773752400
    try:
        resolve_time(spark.createDataFrame([(1,)], "x int"))
        raise AssertionError("a frame without a time column must fail")
    except ValueError:
        pass


def test_weekly_bars_can_start_on_monday(spark, sf001):
    from tickwright.operators.ticks import to_multi_candles
    from tickwright.sources.tables import read_table
    ticks = read_table(spark, sf001, "ticks")
    from pyspark.sql import functions as F
    thu = to_multi_candles(ticks, [604800]).select(F.dayofweek("ts")).distinct().collect()
    mon = to_multi_candles(ticks, [604800], offset_s=4 * 86400).select(F.dayofweek("ts")).distinct().collect()
    assert {r[0] for r in thu} == {5} and {r[0] for r in mon} == {2}
