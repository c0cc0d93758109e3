"""Jobs over recorded order requests: expiries, instrument codes, replies, payouts, funnels, P&L."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.expiry import (digital_order_expiry, digital_strike_expiry, ladder, nearest_expiry,
                                         option_type_of)
from tickwright.functions.instrument import new_code, old_code, recorded_minutes, recorded_side, side_letter
from tickwright.functions.pricing import profit_from_ask, truncate_int
from tickwright.functions.timecols import epoch_seconds, from_seconds, epoch_fraction
from tickwright.operators import positions as pos_ops
from tickwright.operators.asof import asof_join
from tickwright.operators.ranking import rank_desc
from tickwright.operators.catalog import binary_open, open_by_schedule, product_catalog, with_snapshot
from tickwright.plans.message_log import commission_history as commission_history_job
from tickwright.sources.messages import ARRIVAL, arrival_order, messages, vget
from tickwright.session import cut_lineage
from tickwright.sources.tables import read_table

MARGIN = ["forex", "cfd", "crypto"]
OPTIONS = ["turbo-option", "binary-option"]
REPLY_NAMES = ["option", "digital-option-placed", "order-placed-temp"]
ACK_WINDOW_US = 5_000_000


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Order requests, a resent request counted once, with ``t`` (epoch seconds) and ``d`` (minutes)."""
    o = read_table(spark, root, "option_orders").dropDuplicates(["request_id"])
    return o.withColumn("t", epoch_seconds("sent_at")).withColumn("d", F.col("duration_min"))


def assign_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Broker expiry and option type (3 turbo, 1 binary) of every turbo and binary request."""
    o = requests(spark, root).filter(F.col("instrument_type").isin(OPTIONS) & F.col("d").isNotNull())
    best = nearest_expiry("t", "d")
    return o.select("request_id", from_seconds(best["expiry"]).alias("expiry"),
                    option_type_of(best["idx"]).cast("int").alias("option_type"))


def expiry_ladder(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen selectable expiries and the seconds left to each, per turbo/binary request."""
    o = requests(spark, root).filter(F.col("instrument_type").isin(OPTIONS))
    e = o.select("request_id", "t", F.explode(ladder("t")).alias("x"))
    return e.select("request_id", F.col("x.label").alias("label"), from_seconds("x.expiry").alias("expiry"),
                    (F.col("x.expiry") - F.col("t")).cast("long").alias("seconds_left"))


def digital_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Expiry of every digital request by the order rule and by the strike-list rule."""
    o = requests(spark, root).filter((F.col("instrument_type") == "digital-option") & F.col("d").isNotNull())
    return o.select("request_id", from_seconds(digital_order_expiry("t", "d")).alias("order_expiry"),
                    from_seconds(digital_strike_expiry("t", "d")).alias("strike_expiry"))


def instrument_codes(spark: SparkSession, root: str) -> DataFrame:
    """Both instrument id forms of each digital request, and the side and duration recorded in its id."""
    o = requests(spark, root).filter(F.col("instrument_type") == "digital-option")
    cat = read_table(spark, root, "instrument_catalog")
    o = with_snapshot(o, cat, "sent_at")
    digital = cat.filter(F.col("catalog") == "digital").select("snapshot_at", "active_id", F.col("name").alias("_name"))
    o = o.join(F.broadcast(digital), ["snapshot_at", "active_id"], "left")
    E = from_seconds(digital_order_expiry("t", "d"))
    side = side_letter("direction")
    code_new = new_code("active_id", E, "d", side)
    return o.select("request_id", old_code("_name", E, "d", side).alias("code_old"), code_new.alias("code_new"),
                    recorded_side("instrument_id").alias("rec_side"),
                    recorded_minutes("instrument_id").alias("rec_duration"),
                    (F.col("instrument_id") == code_new).alias("matches"))


def classify_orders(spark: SparkSession, root: str) -> DataFrame:
    """Margin requests as buy/sell, market/limit and auto/manual margin."""
    o = requests(spark, root).filter(F.col("instrument_type").isin(MARGIN))
    d = F.lower(F.trim("direction"))
    side = F.when(d == "call", "buy").when(d == "put", "sell")
    kind = F.when(F.col("entry_price").isNull(), "market").otherwise("limit")
    return o.select("request_id", side.alias("side"), kind.alias("order_kind"),
                    F.col("stop_loss").isNull().alias("auto_margin"))


def trading_terms(spark: SparkSession, root: str) -> DataFrame:
    """Maximum and default leverage and overnight fee for every margin request.

    The direct term row matches on asset id; otherwise the catalog row whose
    name contains the asset's digital name is used.  The catalog is a fixed,
    small dimension, so the containment test runs against a broadcast copy.
    """
    o = requests(spark, root).filter(F.col("instrument_type").isin(MARGIN))
    cat = read_table(spark, root, "instrument_catalog")
    o = with_snapshot(o, cat, "sent_at").withColumn("catalog", F.col("instrument_type"))
    terms = cat.select("snapshot_at", "catalog", "active_id", "name", "leverage_tiers", "overnight_fee")
    keys = ["snapshot_at", "catalog", "active_id"]
    direct_terms = terms.drop("name").withColumn("_direct", F.lit(True))
    marked = o.join(F.broadcast(direct_terms), keys, "left")
    direct_rows = marked.filter(F.col("_direct").isNotNull()).select(
        "request_id", "active_id", "leverage_tiers", "overnight_fee")
    no_direct = marked.filter(F.col("_direct").isNull()).select("request_id", "snapshot_at", "catalog", "active_id")
    digital = cat.filter(F.col("catalog") == "digital").select("snapshot_at", "active_id", F.col("name").alias("_dname"))
    no_direct = no_direct.join(F.broadcast(digital), ["snapshot_at", "active_id"], "left")
    t2 = terms.select(F.col("snapshot_at").alias("_ts"), F.col("catalog").alias("_tc"), F.col("active_id").alias("_tid"),
                      F.col("name").alias("_tname"), "leverage_tiers", "overnight_fee")
    cond = ((F.col("snapshot_at") == F.col("_ts")) & (F.col("catalog") == F.col("_tc"))
            & F.col("_tname").contains(F.col("_dname")))
    fallback = no_direct.join(F.broadcast(t2), cond, "left").groupBy("request_id", "active_id").agg(
        F.max_by(F.struct("leverage_tiers", "overnight_fee"), "_tid").alias("_t"))
    fallback = fallback.select("request_id", "active_id", F.col("_t.leverage_tiers").alias("leverage_tiers"),
                               F.col("_t.overnight_fee").alias("overnight_fee"))
    allr = direct_rows.unionByName(fallback)
    tiers = F.col("leverage_tiers")
    default = F.coalesce(F.try_element_at(tiers, F.lit(-1)), F.lit(100))
    return allr.select("request_id", "active_id", F.array_max(tiers).cast("int").alias("max_leverage"),
                       default.cast("int").alias("default_leverage"), "overnight_fee")


def _replies(m: DataFrame) -> DataFrame:
    return m.select(*ARRIVAL, "name", "request_id", vget("$.msg.id", "bigint").alias("reply_id"),
                    vget("$.msg.message").alias("reply_message"))


def order_acks(orders: DataFrame, m: DataFrame) -> DataFrame:
    """Pair requests with their first reply within 5 s: accepted, rejected or timeout.

    Replies join on the request id (an equi-join), then the 5 s window filter
    and a per-request minimum in arrival order.
    """
    r = _replies(m.filter(F.col("name").isin(REPLY_NAMES)))
    j = orders.select("request_id", "sent_at").join(r, "request_id", "inner")
    us = F.unix_micros("received_at") - F.unix_micros("sent_at")
    j = j.filter((us >= 0) & (us <= ACK_WINDOW_US))
    first = j.groupBy("request_id").agg(F.min_by(
        F.struct("name", "reply_id", "reply_message", "received_at"), arrival_order()).alias("_r"))
    out = orders.join(first, "request_id", "left")
    status = (F.when(F.col("_r.reply_id").isNotNull(), "accepted")
              .when(F.col("_r.reply_message").isNotNull(), "rejected").otherwise("timeout"))
    latency = F.when(F.col("_r").isNotNull(), F.floor(
        (F.unix_micros("_r.received_at") - F.unix_micros("sent_at")) / 1000)).cast("long")
    return out.select("*", status.alias("status"),
                      F.when(status == "accepted", F.col("_r.reply_id")).alias("order_id"),
                      F.when(status == "rejected", F.col("_r.reply_message")).alias("reason"),
                      F.when(status != "timeout", latency).alias("latency_ms"),
                      F.col("_r.name").alias("reply_name")).drop("_r")


def _log(spark, root, *names):
    return messages(read_table(spark, root, "ws_messages"), names or None)


def match_order_acks(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its reply status, order id or rejection reason, and latency."""
    acks = order_acks(requests(spark, root), _log(spark, root, *REPLY_NAMES))
    return acks.select("request_id", "status", "order_id", "reason", "latency_ms")


def spot_prices(m: DataFrame) -> DataFrame:
    """Spot call asks of ``client-price-generated`` messages (positive asks only)."""
    prices = "array<struct<strike:string,call:struct<ask:double>>>"
    p = m.filter(F.col("name") == "client-price-generated").select(
        *ARRIVAL, vget("$.msg.asset_id", "bigint").alias("active_id"), vget("$.msg.prices", prices).alias("_p"))
    ask = F.get(F.filter("_p", lambda e: e["strike"] == "SPT"), 0)["call"]["ask"]
    return p.select(*ARRIVAL, "active_id", ask.alias("ask")).filter(F.col("ask") > 0)


def payout_asof(orders: DataFrame, m: DataFrame) -> DataFrame:
    """Digital requests with the payout quoted for their asset in the previous 300 s, else 0."""
    p = spot_prices(m).withColumn("_us", F.unix_micros("received_at"))
    o = orders.withColumn("_us", F.unix_micros("sent_at"))
    j = asof_join(o, p, ["active_id"], "_us", "_us", ["ask"], bucket=300_000_000, tolerance=300_000_000,
                  right_tiebreak=["session", "seq"], prefix="_q_")
    payout = F.coalesce(truncate_int(profit_from_ask("_q_ask")), F.lit(0))
    return j.withColumn("payout", payout.cast("int")).drop("_us", "_q_ask")


def digital_payout_asof(spark: SparkSession, root: str) -> DataFrame:
    """Payout quoted within the five minutes before each digital request (0 when none)."""
    o = requests(spark, root).filter(F.col("instrument_type") == "digital-option")
    return payout_asof(o, _log(spark, root, "client-price-generated")).select("request_id", "active_id", "payout")


def _settled_order_ids(m: DataFrame) -> DataFrame:
    """Order ids with a settlement, by product family."""
    binary = pos_ops.settle_binary(m).select(F.col("option_id").alias("order_id"), F.lit("option").alias("_fam"))
    digital = pos_ops.settle_digital(m).filter("settled").select("order_id", F.lit("digital").alias("_fam"))
    margin_closed = pos_ops.position_events(m).filter(F.col("status") == "closed").select(
        "order_id", F.lit("margin").alias("_fam"))
    return binary.unionByName(digital).unionByName(margin_closed).filter(F.col("order_id").isNotNull()).distinct()


def order_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel per product: requests, accepted, rejected, timeouts and settled."""
    o = requests(spark, root)
    m = _log(spark, root, *REPLY_NAMES, "socket-option-closed", "position-changed")
    acks = order_acks(o, m)
    fam = F.when(F.col("instrument_type").isin(OPTIONS), "option").when(
        F.col("instrument_type") == "digital-option", "digital").otherwise("margin")
    acks = acks.withColumn("_fam", fam).withColumn("day", F.to_date("sent_at"))
    settled = _settled_order_ids(m).withColumn("_settled", F.lit(True))
    j = acks.join(settled, ["order_id", "_fam"], "left")
    g = j.groupBy("day", "instrument_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "timeout").alias("timeouts"),
        F.count_if((F.col("status") == "accepted") & F.col("_settled").isNotNull()).alias("settled"))
    return g


def ack_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of reply latency per product and day."""
    acks = order_acks(requests(spark, root), _log(spark, root, *REPLY_NAMES)).filter(F.col("latency_ms").isNotNull())
    acks = acks.withColumn("day", F.to_date("sent_at"))
    q = F.percentile_approx("latency_ms", [0.5, 0.99], 10000)
    g = acks.groupBy("day", "instrument_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("day", "instrument_type", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p99"))


def _first_reply(m: DataFrame, name: str) -> DataFrame:
    """First reply of a kind per request id in arrival order, with its order id when accepted."""
    r = _replies(m.filter(F.col("name") == name)).filter(F.col("request_id").isNotNull())
    g = r.groupBy("request_id").agg(F.min_by("reply_id", arrival_order()).alias("order_id"))
    return g.filter(F.col("order_id").isNotNull())


def settlements_by_user(o: DataFrame, m: DataFrame) -> DataFrame:
    """Settled profits and stakes with their user, product and settling arrival time."""
    binary = pos_ops.settle_binary_with_time(m)
    owners = _first_reply(m, "option").join(o.select("request_id", "user_id"), "request_id", "inner") \
        .select(F.col("order_id").alias("option_id"), "user_id")
    b = binary.join(owners, "option_id", "inner").select(
        "user_id", F.lit("binary").alias("product"), "profit", "stake", "received_at")
    d = pos_ops.settle_digital(m, with_time=True).filter("settled").select(
        "user_id", F.lit("digital").alias("product"), F.col("profit_v2").alias("profit"), F.col("invest").alias("stake"), "received_at")
    mg = pos_ops.margin_settlements(m).select("user_id", F.lit("margin").alias("product"),
                                             F.col("pnl_realized").alias("profit"), F.col("invest").alias("stake"), "received_at")
    return b.unionByName(d).unionByName(mg).filter(F.col("user_id").isNotNull())


def ranked_traders(spark: SparkSession, root: str) -> DataFrame:
    """Traders with their exact total profit, a decimal, and their ranks worldwide and within their country."""
    o = requests(spark, root)
    m = _log(spark, root, "option", "socket-option-closed", "position-changed")
    s = settlements_by_user(o, m)
    # Decimals add up the same in any order, so equal totals share a rank.
    tot = s.groupBy("user_id").agg(F.sum(F.col("profit").cast("decimal(28,10)")).alias("total_pnl"))
    traders = read_table(spark, root, "traders").select("user_id", "country_id")
    # One row per trader: materialised once so both rankings reuse it.
    tot = cut_lineage(tot.join(traders, "user_id", "left"))
    ranked = rank_desc(tot, "total_pnl", out="world_rank")
    ranked = rank_desc(ranked, "total_pnl", ["country_id"], out="country_rank")
    country = F.when(F.col("country_id").isNotNull(), F.col("country_rank"))
    return ranked.select("user_id", "country_id", "total_pnl", "world_rank", country.alias("country_rank"))


def trader_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Traders ranked by total settled profit worldwide and within their country."""
    return ranked_traders(spark, root).withColumn("total_pnl", F.col("total_pnl").cast("double"))


def trader_daily_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Daily settled trades, wins and profit per trader and product family."""
    o = requests(spark, root)
    m = _log(spark, root, "option", "socket-option-closed", "position-changed")
    s = settlements_by_user(o, m).withColumn("day", F.to_date("received_at"))
    return s.groupBy("user_id", "day", "product").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(F.col("profit") > 0).alias("wins"),
        F.sum("profit").alias("pnl"))


def outcome_by_asset_duration(spark: SparkSession, root: str) -> DataFrame:
    """Win rate and average profit of turbo and binary options per asset, product and duration."""
    o = requests(spark, root).filter(F.col("instrument_type").isin(OPTIONS))
    m = _log(spark, root, "option", "socket-option-closed")
    acc = _first_reply(m, "option").join(o, "request_id", "inner")
    s = pos_ops.settle_binary(m).select(F.col("option_id").alias("order_id"), "win", "profit")
    j = acc.join(s, "order_id", "inner")
    g = j.groupBy("active_id", "instrument_type", "duration_min").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(F.col("win") == "win").alias("wins"),
        F.count_if(F.col("win") == "equal").alias("equals"), F.avg("profit").alias("avg_profit"))
    return g.select("active_id", "instrument_type", "duration_min", "trades", "wins", "equals",
                    (F.col("wins") / F.col("trades")).alias("win_rate"), "avg_profit")


def payout_vs_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Payout quoted before each digital order against the return it settled at."""
    o = requests(spark, root).filter(F.col("instrument_type") == "digital-option")
    m = _log(spark, root, "digital-option-placed", "position-changed", "client-price-generated")
    acc = _first_reply(m, "digital-option-placed").join(o, "request_id", "inner")
    s = pos_ops.settle_digital(m, with_time=True).filter(F.col("settled") & (F.col("close_reason") == "expired"))
    j = acc.join(s.select("order_id", "invest", "close_profit"), "order_id", "inner")
    j = payout_asof(j, m)
    realized = F.when(F.col("invest") != 0, F.lit(100.0) * (F.col("close_profit") - F.col("invest")) / F.col("invest"))
    return j.select("request_id", "order_id", F.col("payout").alias("quoted"), realized.alias("realized"),
                    (realized - F.col("payout")).alias("diff"))


def commission_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Commission in force for every turbo and binary request: stream changes first, catalog otherwise."""
    o = requests(spark, root).filter(F.col("instrument_type").isin(OPTIONS))
    hist = commission_history_job(spark, root).filter(F.col("server_ts").isNotNull()) \
        .withColumn("_us", F.unix_micros("server_ts"))
    o = o.withColumn("_us", F.unix_micros("sent_at"))
    j = asof_join(o, hist, ["instrument_type", "active_id"], "_us", "_us", ["commission"],
                  bucket=86_400_000_000, prefix="_h_")
    cat = read_table(spark, root, "instrument_catalog")
    j = with_snapshot(j, cat, "sent_at").withColumn("catalog", product_catalog("instrument_type"))
    rows = cat.select("snapshot_at", "catalog", "active_id", F.col("commission").alias("_c"),
                      F.lit(True).alias("_listed"))
    j = j.join(F.broadcast(rows), ["snapshot_at", "catalog", "active_id"], "left")
    from_stream = F.col("_h_commission").isNotNull()
    commission = F.when(from_stream, F.col("_h_commission")).when(F.col("_listed"), F.col("_c"))
    source = F.when(from_stream, "stream").when(F.col("_listed"), "catalog")
    return j.select("request_id", commission.cast("int").alias("commission"), source.alias("source"))


def orders_in_closed_market(spark: SparkSession, root: str) -> DataFrame:
    """Requests sent while their product was unlisted, disabled or outside its schedule for the asset."""
    o = requests(spark, root)
    cat = read_table(spark, root, "instrument_catalog")
    o = with_snapshot(o, cat, "sent_at").withColumn("catalog", product_catalog("instrument_type"))
    rows = cat.select("snapshot_at", "catalog", "active_id", "enabled", "is_suspended", "schedule",
                      F.lit(True).alias("_listed"))
    j = o.join(F.broadcast(rows), ["snapshot_at", "catalog", "active_id"], "left")
    is_bin = F.col("catalog").isin("turbo", "binary")
    reason = (F.when(F.col("_listed").isNull(), "unlisted")
              .when(is_bin & ~binary_open(), "disabled")
              .when(~is_bin & ~open_by_schedule("schedule", epoch_fraction("sent_at")), "outside_schedule"))
    return j.select("request_id", "instrument_type", "active_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


__all__ = ["ack_latency_quantiles", "assign_expiry", "classify_orders", "commission_at_order", "digital_expiry",
           "digital_payout_asof", "expiry_ladder", "instrument_codes", "match_order_acks", "order_funnel",
           "orders_in_closed_market", "outcome_by_asset_duration", "payout_vs_settlement", "trader_daily_pnl",
           "leaderboard_page", "trader_leaderboard", "trading_terms"]


def leaderboard_page(spark: SparkSession, root: str, from_pos: int = 1, to_pos: int = 10,
                     country_id: int | None = None) -> DataFrame:
    """One page of the leaderboard: ranks ``from_pos..to_pos`` worldwide, or within one country."""
    lb = trader_leaderboard(spark, root)
    if country_id is None:
        return lb.filter(F.col("world_rank").between(from_pos, to_pos))
    return lb.filter((F.col("country_id") == country_id) & F.col("country_rank").between(from_pos, to_pos))
