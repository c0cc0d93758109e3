"""One-shot price alerts fired by the first tick that touches or crosses their level.

A tick fires an alert when its price is the level, or the asset's tick before
was on the other side.  Time is cut into blocks.  Lowest, highest, first and
last price of a block tell whether a level is reached in it, so each alert is
matched with two blocks at most: the one it was created in, and the first later
one that reaches its level.  Only there are single ticks looked at.  A task
therefore holds one block of one asset, however busy the asset is.

Read as a stream, a tick is settled once no counted tick can come before it any
more.  Younger ticks wait in the state, together with the last settled tick of
each asset.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.timecols import bucket_start_micros
from tickwright.operators.ticks import distinct_ticks
from tickwright.streaming.settling import SETTLED_TICK, TickSettler
from tickwright.streaming.state_tables import StateTables, run_batches

FIRED = "alert_id long, user_id long, active_id long, fired_at timestamp, received_at timestamp, tick_id long, price double"
#: Length of a block in seconds.
BLOCK_SECONDS = 3600


def _first_reached(ticks: pd.DataFrame, alerts: pd.DataFrame) -> pd.DataFrame:
    """The first tick of one block that fires each alert, deleted ones included."""
    ticks = ticks.sort_values(["ts", "tick_id"])
    price, at = ticks["price"].to_numpy(float), ticks["ts"].to_numpy()
    hits = []
    for created, level, before in zip(alerts["created_at"].to_numpy(), alerts["value"].to_numpy(float), alerts["before"].to_numpy(float)):
        start = int(np.searchsorted(at, created, side="right"))
        now, last = price[start:], np.append(before, price)[start:len(price)]
        hit = (now == level) | ((last < level) & (level < now)) | ((now < level) & (level < last))
        hits.append(start + int(hit.argmax()) if hit.any() else -1)
    alerts = alerts.assign(hit=hits)
    alerts = alerts[alerts["hit"] >= 0]
    found = ticks.iloc[alerts["hit"].to_numpy(int)]
    return pd.DataFrame({
        "alert_id": alerts["alert_id"].to_numpy(), "user_id": alerts["user_id"].to_numpy(), "active_id": alerts["asset"].to_numpy(),
        "fired_at": found["ts"].to_numpy(), "received_at": found["received_at"].to_numpy(), "tick_id": found["tick_id"].to_numpy(),
        "price": found["price"].to_numpy(), "deleted_at": alerts["deleted_at"].to_numpy()})


def fire_alerts(ticks: DataFrame, alerts: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """The fired-alert log: one row per alert that fired, at its first qualifying tick.

    Prices that are null, NaN or not positive are ignored, and repeated ticks
    count once.
    """
    ticks = distinct_ticks(ticks.where("price > 0 and not isnan(price)")).select("active_id", "ts", "tick_id", "price", "received_at")
    ticks = ticks.withColumn("block", bucket_start_micros("ts", block_seconds))
    order = F.struct("ts", "tick_id")
    blocks = ticks.groupBy("active_id", "block").agg(
        F.min("price").alias("low"), F.max("price").alias("high"), F.min_by("price", order).alias("first"), F.max_by("price", order).alias("last"))
    blocks = blocks.withColumn("before", F.lag("last").over(Window.partitionBy("active_id").orderBy("block")))

    live = alerts.where("activations > 0 and (deleted_at is null or deleted_at > created_at)").select(
        "alert_id", "user_id", F.col("active_id").alias("asset"), "value", "created_at", "deleted_at", bucket_start_micros("created_at", block_seconds).alias("born"))
    in_time = F.col("deleted_at").isNull() | (F.col("block") < F.unix_micros("deleted_at"))
    jumped = F.col("value").between(F.least("before", "first"), F.greatest("before", "first")) & (F.col("value") != F.col("before"))
    reached = F.col("value").between(F.col("low"), F.col("high")) | F.coalesce(jumped, F.lit(False))
    same = F.col("asset") == F.col("active_id")
    later = live.join(blocks, same & (F.col("block") > F.col("born")) & in_time & reached)
    alert = [c for c in live.columns if c != "asset"]
    later = later.groupBy("active_id", *alert).agg(F.min_by(F.struct("block", "before"), "block").alias("b")).select("active_id", *alert, "b.block", "b.before")
    own = live.join(blocks, same & (F.col("block") == F.col("born"))).select("active_id", *alert, "block", "before")
    sought = own.unionByName(later).drop("born")

    places = ["active_id", "block"]
    near = ticks.join(sought.select(*places).distinct(), places, "left_semi")
    sought = sought.withColumnsRenamed({"active_id": "asset", "block": "in_block"})
    hits = near.groupBy(*places).cogroup(sought.groupBy("asset", "in_block")).applyInPandas(_first_reached, FIRED + ", deleted_at timestamp")
    columns = [c.split()[0] for c in FIRED.split(", ")[1:]] + ["deleted_at"]
    first = hits.groupBy("alert_id").agg(F.min_by(F.struct(*columns), F.struct("fired_at", "tick_id")).alias("f")).select("alert_id", "f.*")
    return first.where("deleted_at is null or fired_at < deleted_at").drop("deleted_at")


def run_alerts(ticks_stream: DataFrame, alerts: DataFrame, path: str, checkpoint: str, lateness_s: int = 600, available_now: bool = True):
    """Log fired alerts below ``path`` as ticks come in, in order of arrival; returns the streaming query.

    Ticks that arrive more than ``lateness_s`` after their time are dropped
    and kept in the log ``late``.
    """
    tables = StateTables(ticks_stream.sparkSession, path)
    settler = TickSettler(tables, lateness_s)

    def step(batch: DataFrame, number: int) -> None:
        settled, state, late = settler.take(batch)
        fired = _still_open(settled, alerts, tables)
        last = settled.groupBy("active_id").agg(F.max_by(F.struct("ts", "tick_id", "price", "received_at"), F.struct("ts", "tick_id")).alias("t"))
        tables.commit(number, {**state, "last": last.select("active_id", "t.*")}, {"fired": fired, "late": late})
        settler.done()

    def with_last(ticks: DataFrame) -> DataFrame:
        return ticks.unionByName(tables.state("last", SETTLED_TICK))

    settler.before = with_last
    return run_batches(ticks_stream, tables, step, checkpoint, available_now)


def _still_open(ticks: DataFrame, alerts: DataFrame, tables: StateTables) -> DataFrame:
    return fire_alerts(ticks, alerts.join(tables.log("fired", FIRED).select("alert_id"), "alert_id", "left_anti"))


def read_fired(tables: StateTables, alerts: DataFrame | None = None) -> DataFrame:
    """The log of fired alerts; pass the ``alerts`` once the stream has ended, to settle those that wait for more ticks."""
    fired = tables.log("fired", FIRED)
    if alerts is None:
        return fired
    waiting = tables.state("waiting", SETTLED_TICK).unionByName(tables.state("last", SETTLED_TICK))
    return fired.unionByName(_still_open(waiting, alerts, tables))
