"""Technical features of every bar as it closes in the live tick stream.

The state of an asset is its last rows of the feature table: every rolling
feature looks back at most 200 bars, and the moving averages go on from their
last values.  A bar is closed when no tick of its minute can still come, and its
features are then written once and never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.features import FEATURE_COLUMNS
from tickwright.operators.incremental import CONTEXT_ROWS, new_feature_rows
from tickwright.operators.ticks import to_candles
from tickwright.streaming.settling import SETTLED_TICK, TickSettler
from tickwright.streaming.state_tables import StateTables, run_batches

#: The next close is not known when a bar closes.
LIVE_COLUMNS = ["active_id", *(c for c in FEATURE_COLUMNS if c not in ("symbol", "timeframe", "next_close"))]
_TYPES = {"active_id": "long", "symbol": "string", "timeframe": "int", "ts": "timestamp", "hour": "int", "minute": "int", "weekday": "int"}
_ROWS = ", ".join(f"{c} {_TYPES.get(c, 'double')}" for c in FEATURE_COLUMNS)


def _new_rows(ticks: DataFrame, tables: StateTables, timeframe: int) -> DataFrame:
    """Feature rows of the bars that ``ticks`` make, after the rows in the state."""
    bars = to_candles(ticks.withColumn("symbol", F.lit(None).cast("string")), timeframe, with_symbol=False)
    bars = bars.select(F.col("active_id").cast("string").alias("symbol"), F.lit(timeframe).alias("timeframe"), "ts", "open", "high", "low", "close",
                       F.col("volume").cast("double").alias("volume"))
    return new_feature_rows(tables.state("recent", _ROWS), bars)


def run_features(ticks_stream: DataFrame, path: str, checkpoint: str, timeframe: int = 60, lateness_s: int = 600, available_now: bool = True):
    """Append the features of each closed bar to the log below ``path``; returns the streaming query."""
    tables = StateTables(ticks_stream.sparkSession, path)
    size = timeframe * 1_000_000
    settler = TickSettler(tables, lateness_s, ", qty long", until=lambda known: known - F.pmod(known, F.lit(size)))

    def step(batch: DataFrame, number: int) -> None:
        settled, state, late = settler.take(batch)
        rows = _new_rows(settled, tables, timeframe).persist()
        newest = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
        recent = rows.unionByName(tables.state("recent", _ROWS)).withColumn("back", F.row_number().over(newest)).where(F.col("back") <= CONTEXT_ROWS).drop("back")
        tables.commit(number, {**state, "recent": recent}, {"features": rows, "late": late})
        rows.unpersist()
        settler.done()

    return run_batches(ticks_stream, tables, step, checkpoint, available_now)


def read_features(tables: StateTables, ended_timeframe: int | None = None) -> DataFrame:
    """Features of all closed bars; once the stream has ended, name its bar length to close the last bars too."""
    rows = tables.log("features", _ROWS)
    if ended_timeframe is not None:
        rows = rows.unionByName(_new_rows(tables.state("waiting", SETTLED_TICK + ", qty long"), tables, ended_timeframe))
    return rows.select(F.col("symbol").cast("long").alias("active_id"), *(F.col(c).cast("long") if c == "volume" else F.col(c) for c in LIVE_COLUMNS[1:]))
