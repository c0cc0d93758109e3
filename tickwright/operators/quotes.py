"""Quote and strike-list messages flattened to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.pricing import profit_from_ask
from tickwright.functions.timecols import from_seconds
from tickwright.sources.messages import vget

STRIKE = "array<struct<value:string,call:struct<id:string>,put:struct<id:string>>>"


def strike_rows(m: DataFrame) -> DataFrame:
    """Strike-list replies flattened: one row per strike with its call and put ids."""
    s = m.select("session", "seq", "received_at", vget("$.msg.underlying").alias("underlying"),
                 from_seconds(vget("$.msg.expiration", "bigint")).alias("expiration"),
                 vget("$.msg.period", "int").alias("period"),
                 F.posexplode(vget("$.msg.strike", STRIKE)).alias("pos", "k"))
    value = F.col("k.value").cast("decimal(38,6)").cast("long")
    strike = (value.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return s.select("session", "seq", "received_at", F.col("pos").cast("int"), "underlying", "expiration", "period",
                    value.alias("value"), strike.alias("strike"), strike.cast("string").alias("strike_text"),
                    F.col("k.call.id").alias("call_id"), F.col("k.put.id").alias("put_id"))


QUOTES = "array<struct<symbols:array<string>,price:struct<ask:double,bid:double>>>"


def quote_rows(m: DataFrame) -> DataFrame:
    """One row per symbol of each quote element, with ask, bid and profit."""
    q = m.select("session", "seq", "received_at", vget("$.msg.active", "bigint").alias("active_id"),
                 vget("$.msg.expiration.period", "int").alias("period"),
                 from_seconds(vget("$.msg.expiration.timestamp", "bigint")).alias("expiration"),
                 F.posexplode(vget("$.msg.quotes", QUOTES)).alias("qpos", "q"))
    q = q.select("*", F.posexplode("q.symbols").alias("spos", "symbol"))
    return q.select("session", "seq", "received_at", F.col("qpos").cast("int"), F.col("spos").cast("int"),
                    "active_id", "period", "expiration", "symbol",
                    F.col("q.price.ask").alias("ask"), F.col("q.price.bid").alias("bid"),
                    profit_from_ask("q.price.ask").alias("profit"))
