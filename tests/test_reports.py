"""Reports, exports and forecasts against plain versions.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tickwright.operators.direction import INPUTS, direction_inputs, direction_scores, fit_direction, forecast_direction

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def candles(symbol: str, n: int, seed: int, minutes: int = 15) -> list[tuple]:
    dice, close, rows = random.Random(seed), 100.0, []
    for i in range(n):
        before, close = close, close * (1 + dice.gauss(0, 0.01))
        rows.append((symbol, minutes * 60, T0 + dt.timedelta(minutes=minutes * i), before, max(before, close) * 1.001, min(before, close) * 0.999, close, float(dice.randrange(1, 99))))
    return rows


CANDLES = "symbol string, timeframe int, ts timestamp, open double, high double, low double, close double, volume double"


def test_directions_use_the_last_hours_only(spark, tmp_path):
    rows = candles("a", 200, 5) + candles("b", 100, 6)
    table = direction_inputs(spark.createDataFrame(rows, CANDLES)).cache()
    old = [(s, t, at, 1.0, 2.0, 0.5, 1.5, 9.0) if at < T0 + dt.timedelta(hours=20) else (s, t, at, *rest) for s, t, at, *rest in rows]
    changed = direction_inputs(spark.createDataFrame(old, CANDLES))
    late = F.col("ts") >= F.lit(T0 + dt.timedelta(hours=32))
    cells = lambda t: {(r["symbol"], r["ts"]): [round(r[c], 9) for c in INPUTS] for r in t.where(late).collect()}
    assert cells(table) == cells(changed)

    assert table.where("split = 'train'").groupBy("symbol").count().orderBy("symbol").collect() == [("a", 169), ("b", 84)]
    rest = forecast_direction(fit_direction(table, str(tmp_path / "model")), table.where("split = 'rest'")).cache()
    assert rest.count() == 30 + 15 and rest.where("p_up between 0 and 1").count() == 45 and rest.where("actual is null").count() == 2
    assert {r["symbol"]: r["n"] for r in direction_scores(rest).collect()} == {"a": 29, "b": 14}
