"""Jobs over the recorded socket log: replies, quotes, strikes, state, deals, settlements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.functions.pricing import profit_from_ask, truncate_int
from tickwright.functions.timecols import epoch_millis, from_millis, from_nanos, from_seconds
from tickwright.operators.asof import asof_join
from tickwright.operators.catalog import asset_names
from tickwright.operators import positions as pos_ops
from tickwright.operators.quotes import QUOTES, quote_rows, strike_rows
from tickwright.sources.messages import arrival_order, decode_log, latest, messages, vget
from tickwright.sources.tables import read_table

UTC = dt.timezone.utc
# Sequence numbers per as-of bucket when looking up the clock on a connection.
SEQ_BUCKET = 100_000


def _log(spark: SparkSession, root: str, *names: str) -> DataFrame:
    return messages(read_table(spark, root, "ws_messages"), names or None)


def decode_message_log(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per valid (session, seq); malformed lines go to the quarantine side output."""
    return decode_log(read_table(spark, root, "ws_messages")).messages


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed log lines with the reason they were rejected."""
    return decode_log(read_table(spark, root, "ws_messages")).quarantine


def feed_candle_rows(spark: SparkSession, root: str) -> DataFrame:
    """History replies flattened to one row per bar, tagged with the request id."""
    m = _log(spark, root, "candles")
    bar = "array<struct<id:bigint,`from`:bigint,`to`:bigint,open:double,close:double,min:double,max:double,volume:double>>"
    m = m.select("session", "seq", "request_id", F.posexplode(vget("$.msg.candles", bar)).alias("pos", "c"))
    return m.select(
        "session", "seq", F.col("pos").cast("int"), "request_id",
        F.col("c.id").alias("bar_id"), from_seconds("c.from").alias("ts"), F.col("c.to").alias("end_epoch"),
        F.col("c.open").alias("open"), F.col("c.max").alias("high"), F.col("c.min").alias("low"),
        F.col("c.close").alias("close"), F.col("c.volume").alias("volume"),
    )


def strike_table(spark: SparkSession, root: str) -> DataFrame:
    """Strike-list replies as one row per strike (value in millionths, exact decimal strike)."""
    return strike_rows(_log(spark, root, "strike-list")).drop("received_at")


def quote_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit percentage of every quoted symbol: ``(100 - ask) * 100 / ask``."""
    return quote_rows(_log(spark, root, "instrument-quotes-generated")).drop("received_at")


def strike_board(spark: SparkSession, root: str) -> DataFrame:
    """Strikes joined to the current call and put quotes; a strike missing either side is dropped."""
    strikes = latest(strike_rows(_log(spark, root, "strike-list")), ["call_id"],
                     ["put_id", "underlying", "expiration", "value"],
                     F.struct("received_at", "session", "seq", "pos"))
    quotes = quote_rows(_log(spark, root, "instrument-quotes-generated"))
    last_q = latest(quotes, ["symbol"], ["ask"], F.struct("received_at", "session", "seq", "qpos", "spos"))
    last_q = last_q.select("symbol", profit_from_ask("ask").alias("profit"))
    calls = last_q.select(F.col("symbol").alias("call_id"), F.col("profit").alias("call_profit"))
    puts = last_q.select(F.col("symbol").alias("put_id"), F.col("profit").alias("put_profit"))
    board = strikes.join(calls, "call_id", "inner").join(puts, "put_id", "inner")
    return board.select("call_id", "put_id", "underlying", "expiration", "value", "call_profit", "put_profit")


def spot_profit(spark: SparkSession, root: str) -> DataFrame:
    """Spot profit per asset, period and expiry from the latest quote message of each."""
    m = _log(spark, root, "instrument-quotes-generated").select(
        "received_at", "session", "seq",
        vget("$.msg.active", "bigint").alias("active_id"),
        vget("$.msg.expiration.period", "int").alias("period"),
        from_seconds(vget("$.msg.expiration.timestamp", "bigint")).alias("expiration"),
        vget("$.msg.quotes", QUOTES).alias("quotes"))
    last = latest(m, ["active_id", "period", "expiration"], ["quotes"])
    flat = F.flatten(F.transform("quotes", lambda q: F.transform(
        q["symbols"], lambda s: F.struct(s.alias("s"), q["price"]["ask"].alias("ask")))))
    spot = F.filter(flat, lambda e: e["s"].contains("SPT"))
    return last.select("active_id", "period", "expiration", profit_from_ask(F.get(spot, 0)["ask"]).alias("profit"))


def commission_history(spark: SparkSession, root: str) -> DataFrame:
    """Commission changes stamped with the last server clock seen earlier on the same connection.

    The clock lookup is an as-of join on ``seq`` within the session, cut
    into sequence buckets, so a long-lived connection never forms one
    window partition.
    """
    m = _log(spark, root, "commission-changed", "timeSync")
    clocks = m.filter(F.col("name") == "timeSync").select(
        "session", "seq", vget("$.msg", "bigint").alias("clock")).filter(F.col("clock").isNotNull())
    changes = m.filter(F.col("name") == "commission-changed").select(
        "session", "seq", vget("$.msg.instrument_type").alias("instrument_type"),
        vget("$.msg.active_id", "bigint").alias("active_id"),
        vget("$.msg.commission.value", "double").alias("_value"))
    changes = asof_join(changes, clocks, ["session"], "seq", "seq", ["clock"], bucket=SEQ_BUCKET, strict=True)
    changes = changes.withColumn("server_ts", from_millis("clock"))
    g = changes.groupBy("instrument_type", "active_id", "server_ts").agg(
        F.max_by("_value", F.struct("seq", "session")).alias("_value"))
    return g.select("instrument_type", "active_id", "server_ts", truncate_int("_value").alias("commission"))


def account_balances(spark: SparkSession, root: str, select_mode: str = "practice") -> DataFrame:
    """Each trader's accounts from their latest balances message, with the selected account marked."""
    acct = "array<struct<id:bigint,user_id:bigint,type:int,amount:double,currency:string>>"
    m = _log(spark, root, "balances").select(*["received_at", "session", "seq"],
                                              F.posexplode(vget("$.msg", acct)).alias("pos", "a"))
    m = m.select("received_at", "session", "seq", "pos", F.col("a.user_id").alias("user_id"),
                 F.col("a.id").alias("balance_id"), F.col("a.type").alias("type"),
                 F.col("a.amount").alias("amount"), F.col("a.currency").alias("currency"))
    newest = m.groupBy("user_id").agg(F.max(arrival_order()).alias("_o"))
    m = m.withColumn("_o", arrival_order()).join(newest, ["user_id", "_o"], "left_semi")
    mode = F.when(F.col("type") == 1, "real").when(F.col("type") == 2, "tournament").when(F.col("type") == 4, "practice")
    m = m.withColumn("mode", mode)
    first_sel = F.min(F.when(F.col("mode") == select_mode, F.col("pos"))).over(Window.partitionBy("user_id"))
    m = m.withColumn("is_selected", F.coalesce(F.col("pos") == first_sel, F.lit(False)))
    return m.select("user_id", "balance_id", "mode", "amount", "currency", "is_selected")


def order_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest message per order and event name across position and option events."""
    return pos_ops.order_state(_log(spark, root, *pos_ops.ORDER_EVENT_NAMES))


def settle_binary(spark: SparkSession, root: str) -> DataFrame:
    """Profit of every settled binary or turbo option from its latest closing message."""
    return pos_ops.settle_binary(_log(spark, root, "socket-option-closed"))


def settle_digital(spark: SparkSession, root: str) -> DataFrame:
    """Digital positions settled from their latest position event by both profit rules."""
    return pos_ops.settle_digital(_log(spark, root, "position-changed"))


def split_candle_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Multi-size candle updates expanded to one row per size; close is the message value."""
    entry = "map<string,struct<`from`:bigint,open:double,min:double,max:double,volume:double>>"
    m = _log(spark, root, "candles-generated").select(
        "session", "seq", vget("$.msg.active_id", "bigint").alias("active_id"),
        from_nanos(vget("$.msg.at", "decimal(38,0)")).alias("at"),
        vget("$.msg.ask", "double").alias("ask"), vget("$.msg.bid", "double").alias("bid"),
        vget("$.msg.value", "double").alias("value"),
        F.explode(vget("$.msg.candles", entry)).alias("size", "c"))
    return m.select("session", "seq", "active_id", F.col("size").cast("int").alias("size"),
                    from_seconds("c.from").alias("ts"), "at", F.col("c.open").alias("open"),
                    F.col("c.max").alias("high"), F.col("c.min").alias("low"), F.col("value").alias("close"),
                    F.col("c.volume").alias("volume"), "ask", "bid")


def candle_updates(m: DataFrame) -> DataFrame:
    """Single-size candle update messages as typed rows."""
    return m.select("received_at", "session", "seq",
                    vget("$.msg.active_id", "bigint").alias("active_id"), vget("$.msg.size", "int").alias("size"),
                    from_seconds(vget("$.msg.from", "bigint")).alias("ts"),
                    vget("$.msg.open", "double").alias("open"), vget("$.msg.max", "double").alias("high"),
                    vget("$.msg.min", "double").alias("low"), vget("$.msg.close", "double").alias("close"),
                    vget("$.msg.volume", "double").alias("volume"))


def latest_candle(spark: SparkSession, root: str) -> DataFrame:
    """Latest candle update per known asset, whatever its bar size."""
    u = candle_updates(_log(spark, root, "candle-generated"))
    known = read_table(spark, root, "instrument_catalog").select("active_id").distinct()
    u = u.join(F.broadcast(known), "active_id", "left_semi")
    return latest(u, ["active_id"], ["size", "ts", "close", "session", "seq"])


def latest_trader_mood(spark: SparkSession, root: str) -> DataFrame:
    """Current traders' mood per asset and instrument."""
    m = _log(spark, root, "traders-mood-changed").select(
        "received_at", "session", "seq", vget("$.msg.asset_id", "bigint").alias("asset_id"),
        vget("$.msg.instrument").alias("instrument"), vget("$.msg.value", "double").alias("value"))
    return latest(m, ["asset_id", "instrument"], ["value", "received_at"])


def quote_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest whole quote message per asset, period and expiry, one row per symbol."""
    m = _log(spark, root, "instrument-quotes-generated").select(
        "received_at", "session", "seq",
        vget("$.msg.active", "bigint").alias("active_id"),
        vget("$.msg.expiration.period", "int").alias("period"),
        from_seconds(vget("$.msg.expiration.timestamp", "bigint")).alias("expiration"),
        vget("$.msg.quotes", QUOTES).alias("quotes"))
    last = latest(m, ["active_id", "period", "expiration"], ["quotes", "seq"])
    q = last.select("active_id", "period", "expiration", "seq", F.posexplode("quotes").alias("qpos", "q"))
    q = q.select("*", F.posexplode("q.symbols").alias("spos", "symbol"))
    keys = ["active_id", "period", "expiration", "symbol"]
    snap = q.groupBy(*keys).agg(F.max_by(F.struct(F.col("q.price.ask").alias("ask"), F.col("q.price.bid").alias("bid"),
                                                  F.col("seq")), F.struct("qpos", "spos")).alias("_l"))
    return snap.select(*keys, F.col("_l.ask").alias("ask"), F.col("_l.bid").alias("bid"), F.col("_l.seq").alias("seq"))


def top_assets_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest top-assets list per instrument type, one row per listed asset."""
    item = "array<struct<active_id:bigint,popularity:struct<value:double>,spot_profit:struct<value:double>>>"
    m = _log(spark, root, "top-assets-updated").select(
        "received_at", "session", "seq", vget("$.msg.instrument_type").alias("instrument_type"),
        vget("$.msg.data", item).alias("data"))
    last = latest(m, ["instrument_type"], ["data"])
    e = last.select("instrument_type", F.posexplode("data").alias("pos", "d"))
    return e.select("instrument_type", F.col("pos").cast("int"), F.col("d.active_id").alias("active_id"),
                    F.col("d.popularity.value").alias("popularity"), F.col("d.spot_profit.value").alias("spot_profit"))


DEAL_FEEDS = ["live-deal-binary-option-placed", "live-deal-digital-option", "live-deal"]


def deals(m: DataFrame, names: DataFrame) -> DataFrame:
    """The three live deal feeds in one shape, with asset names."""
    d = m.select(
        "session", "seq", "received_at", F.col("name").alias("feed"),
        F.coalesce(vget("$.msg.active_id", "bigint"), vget("$.msg.instrument_active_id", "bigint")).alias("active_id"),
        F.coalesce(vget("$.msg.option_type"), vget("$.msg.instrument_type")).alias("product"),
        F.coalesce(vget("$.msg.direction"), vget("$.msg.instrument_dir")).alias("direction"),
        vget("$.msg.amount_enrolled", "double").alias("amount"),
        vget("$.msg.user_id", "bigint").alias("user_id"),
        vget("$.msg.country_id", "int").alias("country_id"),
        from_millis(vget("$.msg.created_at", "bigint")).alias("created_at"),
    )
    return d.join(F.broadcast(names), "active_id", "left")


def live_deals(spark: SparkSession, root: str, active_id: int | None = None, product: str | None = None) -> DataFrame:
    """All live deals with asset names, optionally only one asset and/or product."""
    d = deals(_log(spark, root, *DEAL_FEEDS), asset_names(read_table(spark, root, "instrument_catalog")))
    if active_id is not None:
        d = d.filter(F.col("active_id") == active_id)
    if product is not None:
        d = d.filter(F.col("product") == product)
    return d.select("session", "seq", "feed", "active_id", "asset_name", "product", "direction", "amount",
                    "user_id", "country_id", "created_at")


def approx_distinct_traders(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct traders per asset and day, by a theta sketch that is exact for small groups."""
    d = deals(_log(spark, root, *DEAL_FEEDS), asset_names(read_table(spark, root, "instrument_catalog")))
    return d.groupBy("active_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", 12)), F.lit(0)).cast("long").alias("traders"))


def deal_volume_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily deal count, amount and distinct traders per country and product."""
    d = deals(_log(spark, root, *DEAL_FEEDS), asset_names(read_table(spark, root, "instrument_catalog")))
    d = d.withColumn("day", F.to_date("created_at"))
    keys = ["country_id", "product", "day"]
    g = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("amount"),
                             F.count_distinct("user_id").alias("traders"))
    countries = read_table(spark, root, "countries").select("country_id", "code")
    out = g.join(F.broadcast(countries), "country_id", "left")
    return out.select("country_id", "code", "product", "day", "deals", "amount", "traders")


def server_clock_drift(spark: SparkSession, root: str) -> DataFrame:
    """Offset between the broker clock messages and local arrival time, per connection."""
    m = _log(spark, root, "timeSync").select("session", "received_at", vget("$.msg", "bigint").alias("_ms"))
    m = m.filter(F.col("_ms").isNotNull()).withColumn("offset_ms", epoch_millis("received_at") - F.col("_ms"))
    return m.groupBy("session").agg(
        F.count(F.lit(1)).alias("syncs"), F.min("offset_ms").alias("min_offset_ms"),
        F.max("offset_ms").alias("max_offset_ms"), F.avg("offset_ms").alias("mean_offset_ms"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))


def position_history(spark: SparkSession, root: str,
                     start: dt.datetime = dt.datetime(2026, 3, 9, tzinfo=UTC),
                     end: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=UTC),
                     instrument_types: list[str] | None = None, limit: int = 30, offset: int = 0) -> DataFrame:
    """A page of each trader's closed positions in ``[start, end)``, newest first."""
    return pos_ops.position_history(_log(spark, root, "position-changed"), start, end, instrument_types, limit, offset)


def mark_to_market(spark: SparkSession, root: str) -> DataFrame:
    """Open digital positions revalued at each quote update from their neighbouring strikes' bids."""
    return pos_ops.mark_to_market(_log(spark, root, "position-changed", "instrument-quotes-generated"))
