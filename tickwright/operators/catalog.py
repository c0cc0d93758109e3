"""Instrument catalog: snapshots in effect, asset names, schedules and payouts.

The catalog is a fixed-size dimension (a few snapshots of a few hundred
assets per product), so joins against it may broadcast it.  Event tables
(ticks, orders) are never collected; they are joined to the snapshot in
effect through a small interval table of snapshot times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.names import second_token, strip_prefix

# Catalog preference when one snapshot lists an asset id in several catalogs.
NAME_PRIORITY = ["digital", "turbo", "binary", "forex", "cfd", "crypto"]
# Upsert order of catalogs when refreshing the name -> id map.
REFRESH_ORDER = ["binary", "turbo", "crypto", "forex", "cfd"]
# Order product type -> catalog name.
PRODUCT_CATALOG = {"turbo-option": "turbo", "binary-option": "binary", "digital-option": "digital"}


def product_catalog(instrument_type) -> Column:
    c = F.col(instrument_type) if isinstance(instrument_type, str) else instrument_type
    expr = F.when(c == "turbo-option", "turbo").when(c == "binary-option", "binary").when(c == "digital-option", "digital")
    return expr.otherwise(c)


def snapshot_intervals(catalog: DataFrame) -> DataFrame:
    """One row per snapshot time with the time the next snapshot replaces it."""
    snaps = catalog.select("snapshot_at").distinct()
    w = Window.orderBy("snapshot_at")
    return snaps.withColumn("valid_until", F.lead("snapshot_at").over(w))


def with_snapshot(events: DataFrame, catalog: DataFrame, at: str, alias: str = "snapshot_at") -> DataFrame:
    """Add the snapshot in effect at ``at`` (newest at or before it); NULL before the first.

    The interval table has one row per snapshot (a fixed, small count), so
    it is broadcast and each event matches at most one interval.
    """
    iv = F.broadcast(snapshot_intervals(catalog).withColumnRenamed("snapshot_at", "_snap"))
    cond = (F.col(at) >= F.col("_snap")) & (F.col("valid_until").isNull() | (F.col(at) < F.col("valid_until")))
    out = events.join(iv, cond, "left").drop("valid_until")
    return out.withColumnRenamed("_snap", alias)


def catalog_at(catalog: DataFrame, as_of) -> DataFrame:
    """Catalog rows of the snapshot in effect at a fixed time (none before the first)."""
    ts = F.lit(as_of).cast("timestamp")
    newest = catalog.filter(F.col("snapshot_at") <= ts).agg(F.max("snapshot_at").alias("_s"))
    return catalog.join(F.broadcast(newest), catalog["snapshot_at"] == F.col("_s"), "left_semi")


def asset_names(catalog: DataFrame) -> DataFrame:
    """``active_id -> asset_name`` from the newest snapshot listing the id.

    Within that snapshot the catalog order digital, turbo, binary, forex,
    cfd, crypto decides; the name loses everything up to its first dot.
    """
    prio = F.array_position(F.array(*[F.lit(c) for c in NAME_PRIORITY]), F.col("catalog"))
    prio = F.when(prio == 0, F.lit(len(NAME_PRIORITY) + 1)).otherwise(prio)
    order = F.struct((-F.unix_micros("snapshot_at")).alias("s"), prio.alias("p"))
    return catalog.groupBy("active_id").agg(F.min_by(strip_prefix("name"), order).alias("asset_name"))


def open_by_schedule(schedule, epoch) -> Column:
    """True when some interval has ``open < epoch < close`` (both strict); empty or NULL is closed."""
    s = F.col(schedule) if isinstance(schedule, str) else schedule
    e = epoch
    return F.coalesce(F.exists(s, lambda iv: (iv["open"] < e) & (e < iv["close"])), F.lit(False))


def binary_open(enabled="enabled", suspended="is_suspended") -> Column:
    """Binary and turbo are open when enabled and not suspended (NULL counts as closed)."""
    return F.coalesce(F.col(enabled) & ~F.col(suspended), F.lit(False))


def name_key(catalog_col="catalog", name="name") -> Column:
    """Key of a name in the name -> id map: second dot token for binary/turbo, else the whole name."""
    c = F.col(catalog_col)
    return F.when(c.isin("binary", "turbo"), second_token(name)).otherwise(F.col(name))
