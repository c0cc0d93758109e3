"""Put the ticks of a stream back in order of time, with bounded lateness.

Ticks arrive in order of ``received_at``, and those that come more than the
lateness after their time do not count.  So once a tick has arrived at some
moment, no counted tick from before that moment less the lateness is still to
come, and everything earlier is settled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.operators.ticks import distinct_ticks
from tickwright.streaming.state_tables import StateTables

SETTLED_TICK = "active_id long, ts timestamp, tick_id long, price double, received_at timestamp"
LATE = "tick_id long"


class TickSettler:
    """Split the ticks of each micro-batch into settled and waiting ones.

    ``extra`` names further columns to keep, and ``before`` may add ticks to
    the settled ones of a batch.  ``until`` turns the moment up to which all
    is known into the moment before which ticks are settled.
    """

    def __init__(self, tables: StateTables, lateness_s: int, extra: str = "", until: Callable[[Column], Column] = lambda known: known):
        self.tables, self.lateness, self.until = tables, lateness_s * 1_000_000, until
        self.schema = SETTLED_TICK + extra
        self.before: Callable[[DataFrame], DataFrame] = lambda ticks: ticks
        self._held: list[DataFrame] = []

    def take(self, batch: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
        """``(settled ticks, state to commit, dropped late ticks)``; call :meth:`done` after the commit."""
        columns = [c.split()[0] for c in self.schema.split(", ")]
        batch = batch.persist()
        known = self.tables.state("known", "micros long").first()
        known = known[0] if known else None
        newest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        now = max((x for x in (known, newest and newest - self.lateness) if x is not None), default=0)
        in_time = F.unix_micros("received_at") - F.unix_micros("ts") <= self.lateness
        counted = batch.where(in_time & (F.col("price") > 0) & ~F.isnan("price")).select(*columns)
        if known is not None:  # what is older has been settled, so this is a copy of a settled tick
            counted = counted.where(F.unix_micros("ts") >= self.until(F.lit(known)))
        ticks = distinct_ticks(counted.unionByName(self.tables.state("waiting", self.schema))).persist()
        self._held = [batch, ticks]
        settled = F.unix_micros("ts") < self.until(F.lit(now))
        state = {"waiting": ticks.where(~settled), "known": batch.sparkSession.createDataFrame([(now,)], "micros long")}
        return self.before(ticks.where(settled)), state, batch.where(~in_time).select("tick_id")

    def done(self) -> None:
        for table in self._held:
            table.unpersist()


def dropped_ticks(tables: StateTables) -> int:
    """How many ticks came too late, each counted once."""
    return tables.log("late", LATE).distinct().count()
