"""Holes in the candle history closed with tick bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickwright.operators.gap_filling import added_bars, fill_gaps, history_gaps
from tickwright.operators.history import read_history, write_history

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
BAR = "symbol string, timeframe int, ts timestamp, open double, high double, low double, close double, volume double"


def bars(spark, seconds, symbol="AAA", timeframe=60):
    return spark.createDataFrame([(symbol, timeframe, START + dt.timedelta(seconds=s), 1.0, 1.0, 1.0, 1.0, None) for s in seconds], BAR)


def ticks(spark, seconds, symbol="AAA"):
    rows = [(i, symbol, START + dt.timedelta(seconds=s), 2.0 + i, None) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp, price double, qty long")


def added(filled):
    return sorted((r.symbol, int((r.ts.astimezone(dt.timezone.utc) - START).total_seconds()))
                  for r in filled.filter("source = 'ticks'").collect())


def test_only_bars_that_fit_a_gap_are_added(spark, tmp_path):
    # Bars at 0, 60, 300 and, off the minute, at 510; ticks before, inside, between and after them.
    history = bars(spark, [0, 60, 300, 510]).unionByName(bars(spark, [0, 600], "BBB")).unionByName(bars(spark, [0], "CCC", 0))
    found = fill_gaps(history, ticks(spark, [-30, 10, 125, 130, 250, 301, 365, 430, 490, 900]))
    assert added(found) == [("AAA", 120), ("AAA", 240), ("AAA", 360), ("AAA", 420)]
    first = found.filter("source = 'ticks'").orderBy("ts").first()
    assert (first.open, first.high, first.low, first.close, first.volume) == (4.0, 5.0, 4.0, 5.0, None)
    assert {tuple(r) for r in added_bars(found).collect()} == {("AAA", 60, 4, 4), ("BBB", 60, 2, 0), ("CCC", 0, 1, 0)}
    left = history_gaps(found.filter("symbol = 'AAA'")).select(F.unix_seconds("gap_start") - int(START.timestamp()), "missing_bars")
    assert sorted(map(tuple, left.collect())) == [(180, 1), (480, 0)]

    write_history(found, str(tmp_path / "history"))
    stored = read_history(spark, str(tmp_path / "history"))
    assert stored.count() == found.count()
    again = fill_gaps(stored, ticks(spark, [-30, 10, 125, 130, 250, 301, 365, 430, 490, 900]))
    assert added(again) == []


def test_empty_tables(spark):
    assert fill_gaps(bars(spark, []), ticks(spark, [1])).count() == 0
    assert fill_gaps(bars(spark, [0, 600]), ticks(spark, [])).count() == 2


def test_no_bar_is_compared_with_all_later_ones(spark):
    plan = fill_gaps(bars(spark, [0, 600]), ticks(spark, [1]))._jdf.queryExecution().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
