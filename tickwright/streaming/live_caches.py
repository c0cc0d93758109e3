"""The newest message per key of the socket log, kept up to date by a stream.

Four caches hold what a client needs to resume: the last candle of each asset,
its quotes by period, the traders' mood and the top assets.  An entry is
replaced as a whole by the message that arrived last, whatever the batch it is
read in.  The table has one row per asset and part, so it stays small however
long the log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.pricing import profit_from_ask
from tickwright.functions.timecols import from_seconds
from tickwright.operators.quotes import QUOTES
from tickwright.sources.messages import _parsed, _valid, arrival_order, latest, vget
from tickwright.streaming.log_stream import read_log_stream
from tickwright.streaming.state_tables import StateTables, run_batches

#: Message names and the fields that tell their entries apart: the asset, and the part of its data.
CACHES = {
    "candle-generated": ("$.msg.active_id", None),
    "instrument-quotes-generated": ("$.msg.active", "$.msg.expiration.period"),
    "traders-mood-changed": ("$.msg.asset_id", "$.msg.instrument"),
    "top-assets-updated": (None, "$.msg.instrument_type"),
}
ENTRY = "name string, active_id long, part string, session string, seq long, received_at timestamp, msg string"
_KEY = ["name", "active_id", "part"]
_REST = ["session", "seq", "received_at", "msg"]


def cache_entries(raw: DataFrame, catalog: DataFrame | None = None, names: list[str] | None = None) -> DataFrame:
    """The newest message per key in ``raw``, a table of log lines.

    With a ``catalog``, candles of assets that it does not list are left out.
    """
    caches = {name: CACHES[name] for name in names or CACHES}
    field = lambda side, kind: F.coalesce(*(F.when(F.col("name") == name, vget(keys[side], kind)) for name, keys in caches.items() if keys[side]),
                                          F.lit(None).cast(kind))
    # An entry lacks nothing that its cache is keyed by.
    whole = F.lit(False)
    for name, keys in caches.items():
        present = [F.col(c).isNotNull() for c, path in zip(("active_id", "part"), keys) if path]
        whole = whole | ((F.col("name") == name) & (present[0] if len(present) == 1 else present[0] & present[1]))
    rows = _parsed(raw).where(_valid() & F.col("name").isin(list(caches))).select(
        "name", field(0, "bigint").alias("active_id"), field(1, "string").alias("part"), "session", "seq", "received_at",
        F.expr("to_json(variant_get(v, '$.msg'))").alias("msg")).where(whole)
    newest = latest(rows, _KEY, _REST)
    if catalog is None:
        return newest
    listed = F.broadcast(catalog.select(F.col("active_id").alias("listed")).distinct())
    return newest.join(listed, F.col("active_id") == F.col("listed"), "left").where(
        (F.col("name") != "candle-generated") | F.col("listed").isNotNull()).drop("listed")


def run_caches(spark: SparkSession, source: str, path: str, checkpoint: str, catalog: DataFrame | None = None,
               names: list[str] | None = None, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the caches below ``path`` up to date from the log files below ``source``; returns the streaming query."""
    tables = StateTables(spark, path)

    def step(batch: DataFrame, number: int) -> None:
        entries = tables.state("entries", ENTRY).unionByName(cache_entries(batch, catalog, names))
        tables.commit(number, {"entries": latest(entries, _KEY, _REST, arrival_order())}, {})

    return run_batches(read_log_stream(spark, source, max_files_per_trigger), tables, step, checkpoint, available_now)


def read_caches(spark: SparkSession, path: str) -> DataFrame:
    """The caches as of the last finished micro-batch."""
    return StateTables(spark, path).state("entries", ENTRY)


def cached_quotes(entries: DataFrame) -> DataFrame:
    """One row per symbol of the newest quote message of each asset and period.

    A symbol that a message repeats keeps its last element.
    """
    field = lambda name, kind: F.expr(f"try_variant_get(parse_json(msg), '{name}', '{kind}')")
    quotes = entries.where("name = 'instrument-quotes-generated'").select(
        "active_id", F.expr("try_cast(part as int)").alias("period"), from_seconds(field("$.expiration.timestamp", "bigint")).alias("expiration"),
        "session", "seq", F.posexplode(field("$.quotes", QUOTES)).alias("place", "quote"))
    symbols = quotes.select("*", F.explode("quote.symbols").alias("symbol"))
    value = F.struct("expiration", F.col("quote.price.ask").alias("ask"), F.col("quote.price.bid").alias("bid"), "session", "seq")
    last = symbols.where("symbol is not null").groupBy("active_id", "period", "symbol").agg(F.max_by(value, "place").alias("q"))
    return last.select("active_id", "period", "symbol", "q.expiration", "q.ask", "q.bid", profit_from_ask("q.ask").alias("profit"), "q.session", "q.seq")
