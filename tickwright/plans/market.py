"""Jobs over the instrument catalog: names, id map, trading hours, payouts, backfill plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.names import strip_prefix
from tickwright.functions.pricing import payout_from_commission
from tickwright.operators.catalog import (REFRESH_ORDER, asset_names, binary_open, catalog_at, name_key,
                                          open_by_schedule)
from tickwright.operators.gap_filling import with_closed_reason
from tickwright.sources.backfill import page_plan
from tickwright.sources.tables import read_table

UTC = dt.timezone.utc


def asset_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Price alerts with their asset name and the owner's country code; every alert kept once."""
    alerts = read_table(spark, root, "price_alerts")
    names = asset_names(read_table(spark, root, "instrument_catalog"))
    traders = read_table(spark, root, "traders").select("user_id", "country_id")
    countries = read_table(spark, root, "countries").select("country_id", F.col("code").alias("country_code"))
    out = alerts.join(F.broadcast(names), "active_id", "left").join(traders, "user_id", "left") \
        .join(F.broadcast(countries), "country_id", "left")
    return out.select("alert_id", "user_id", "active_id", "asset_name", "country_code")


def refresh_asset_ids(spark: SparkSession, root: str) -> DataFrame:
    """Final name -> id map after upserting every snapshot's catalogs in order, later entries winning."""
    cat = read_table(spark, root, "instrument_catalog").filter(F.col("catalog").isin(REFRESH_ORDER))
    prio = F.array_position(F.array(*[F.lit(c) for c in REFRESH_ORDER]), F.col("catalog"))
    c = cat.withColumn("name_key", name_key()).filter(F.col("name_key").isNotNull())
    order = F.struct(F.col("snapshot_at"), prio.alias("p"), F.col("active_id"))
    g = c.groupBy("name_key").agg(F.max_by(F.struct("active_id", "snapshot_at", "catalog"), order).alias("_w"))
    return g.select(F.col("name_key").alias("name"), F.col("_w.active_id").alias("active_id"),
                    F.col("_w.snapshot_at").alias("snapshot_at"), F.col("_w.catalog").alias("catalog"))


def closed_market_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that arrived while their asset's digital schedule was closed, with the reason."""
    ticks = read_table(spark, root, "ticks").select("tick_id", "active_id", "ts").dropDuplicates(["tick_id"])
    cat = read_table(spark, root, "instrument_catalog")
    return with_closed_reason(ticks, cat).filter(F.col("reason").isNotNull())


def market_status(spark: SparkSession, root: str,
                  as_of: dt.datetime = dt.datetime(2026, 3, 18, 12, 0, tzinfo=UTC)) -> DataFrame:
    """Open or closed for every listed asset and product at ``as_of``."""
    cat = catalog_at(read_table(spark, root, "instrument_catalog"), as_of)
    epoch = F.lit(int(as_of.timestamp()))
    is_bin = F.col("catalog").isin("binary", "turbo")
    is_open = F.when(is_bin, binary_open()).otherwise(open_by_schedule("schedule", epoch))
    return cat.select("catalog", "active_id", strip_prefix("name").alias("name"), is_open.alias("is_open"))


def payout_table(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Turbo and binary payout per asset name, one column per product."""
    cat = read_table(spark, root, "instrument_catalog")
    if as_of is None:
        newest = cat.agg(F.max("snapshot_at").alias("_s"))
        cat = cat.join(F.broadcast(newest), cat["snapshot_at"] == F.col("_s"), "left_semi")
    else:
        cat = catalog_at(cat, as_of)
    rows = cat.filter(F.col("catalog").isin("turbo", "binary")).select(
        strip_prefix("name").alias("name"), "catalog", payout_from_commission("commission").alias("payout"))
    wide = rows.groupBy("name").pivot("catalog", ["turbo", "binary"]).agg(F.first("payout"))
    return wide.select("name", F.col("turbo").alias("turbo_payout"), F.col("binary").alias("binary_payout"))


def backfill_page_plan(spark: SparkSession, root: str, timeframe: int = 300, days: int = 30,
                       as_of: dt.datetime = dt.datetime(2026, 3, 30, tzinfo=UTC)) -> DataFrame:
    """History requests that backfill ``days`` of bars for every digital asset, 1,000 bars a page."""
    cat = read_table(spark, root, "instrument_catalog")
    newest = cat.agg(F.max("snapshot_at").alias("_s"))
    assets = cat.filter(F.col("catalog") == "digital").join(
        F.broadcast(newest), F.col("snapshot_at") == F.col("_s"), "left_semi").select("active_id").distinct()
    return page_plan(assets, timeframe, days, as_of)
