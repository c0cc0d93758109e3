"""Paged history backfill: plan the pages, fetch them on executors.

A backfill of ``days`` of ``timeframe``-second bars needs
``days * 86400 / timeframe`` bars, fetched newest first in pages of at most
1,000 bars.  Pages are fixed time ranges, so they are independent and run in
parallel; market closures simply make a page return fewer bars.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.schemas import FEED_CANDLES

PAGE_BARS = 1000


def page_plan(assets: DataFrame, timeframe: int, days: int, as_of: dt.datetime,
              page_bars: int = PAGE_BARS) -> DataFrame:
    """One row per ``(active_id, page)``: first and last bar start (inclusive) and bar count."""
    needed = (days * 86400) // timeframe
    end0 = (int(as_of.timestamp()) // timeframe) * timeframe
    pages = -(-needed // page_bars)
    p = assets.select("active_id", F.explode(F.sequence(F.lit(0), F.lit(max(pages - 1, 0)))).alias("page"))
    if pages == 0:
        p = p.limit(0)
    upto = F.least((F.col("page") + 1) * page_bars, F.lit(needed))
    first = F.lit(end0) - (upto - 1) * timeframe
    last = F.lit(end0) - F.col("page") * page_bars * timeframe
    return p.select("active_id", F.col("page").cast("int"), F.timestamp_seconds(first).alias("first_start"),
                    F.timestamp_seconds(last).alias("last_start"),
                    (upto - F.col("page") * page_bars).cast("int").alias("bars"))


Fetch = Callable[[int, int, int, int], pd.DataFrame]


def fetch_pages(plan: DataFrame, timeframe: int, fetch: Fetch) -> DataFrame:
    """Call ``fetch(active_id, timeframe, first_epoch, last_epoch)`` once per page, on executors.

    ``fetch`` returns a pandas frame in the ``feed_candles`` layout; the pages
    are spread over tasks by a hash of (asset, page), so one slow asset does
    not serialise the backfill.  The result feeds the history merge.
    """
    cols = [f.name for f in FEED_CANDLES.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples(index=False):
                got = fetch(int(row.active_id), timeframe, int(row.first_epoch), int(row.last_epoch))
                if got is not None and len(got):
                    yield got.reindex(columns=cols)

    tasks = plan.select("active_id", "page", F.unix_seconds("first_start").alias("first_epoch"),
                        F.unix_seconds("last_start").alias("last_epoch")).repartition("active_id", "page")
    return tasks.mapInPandas(run, schema=FEED_CANDLES)
