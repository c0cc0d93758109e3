"""Bounded live candle buffer per asset and bar size.

Updates are applied in arrival order.  A known bar start is replaced; a new
start, when the buffer is full, first evicts the smallest buffered start,
even when the newcomer is older.  The state per key is at most ``capacity``
bars, both in batch (a sorted scan per key) and in streaming
(``applyInPandasWithState``).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

KEY = ["active_id", "size"]
BAR = ["ts", "open", "high", "low", "close", "volume", "seq"]
ORDER = ["received_at", "session", "seq"]
OUT_SCHEMA = ("active_id long, size int, ts timestamp, open double, high double, low double, close double, "
              "volume double, seq long")
STREAM_SCHEMA = OUT_SCHEMA + ", version long"
STATE_SCHEMA = "bars string, version long"


def apply_updates(buffer: dict, records: list[dict], capacity: int) -> dict:
    """Apply update records (in arrival order) to ``{start: record}`` and return the buffer."""
    for r in records:
        start = r["ts"]
        if start not in buffer and len(buffer) >= capacity:
            del buffer[min(buffer)]
        buffer[start] = r
    return buffer


def _plain(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return int(v.value // 1000)
    return v.item() if hasattr(v, "item") else v


def _records(pdf: pd.DataFrame) -> list[dict]:
    pdf = pdf.assign(ts=pdf["ts"].astype("int64") // 1000) if len(pdf) else pdf
    return [{c: _plain(r[c]) for c in BAR} for r in pdf.to_dict("records")]


def _frame(key, buffer: dict, version: int | None = None) -> pd.DataFrame:
    rows = [{"active_id": key[0], "size": key[1], **r} for _, r in sorted(buffer.items())]
    out = pd.DataFrame(rows, columns=KEY + BAR)
    out["ts"] = pd.to_datetime(out["ts"], unit="us")
    if version is not None:
        out["version"] = version
    return out


def buffer_batch(updates: DataFrame, capacity: int = 100) -> DataFrame:
    """Final buffers from a table of updates (columns KEY, BAR and the arrival order).

    Rows are clustered by key and sorted by arrival inside each partition;
    the scan keeps only the current key's buffer in memory.
    """
    ordered = updates.select(*KEY, *BAR, "received_at", "session").repartition(*KEY) \
        .sortWithinPartitions(*KEY, *ORDER)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, buf = None, {}
        for b in batches:
            for k, grp in b.groupby(KEY, sort=False):
                k = tuple(int(x) for x in k)
                if k != key:
                    if key is not None and buf:
                        yield _frame(key, buf)
                    key, buf = k, {}
                apply_updates(buf, _records(grp), capacity)
        if key is not None and buf:
            yield _frame(key, buf)

    return ordered.mapInPandas(scan, OUT_SCHEMA)


def buffer_stream(updates: DataFrame, capacity: int = 100) -> DataFrame:
    """Streaming buffers with the state per (asset, size) kept in the checkpoint.

    Every micro-batch emits the whole buffer of each updated key with a
    growing ``version``; the rows of the highest version per key are the
    buffer (see :func:`latest_snapshot`).  Within a micro-batch rows are
    applied in arrival order; across batches the source order holds.
    """
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        buf, version = {}, 0
        if state.exists:
            bars, version = state.get
            buf = {r["ts"]: r for r in json.loads(bars)}
        rows = pd.concat(list(pdfs)).sort_values(ORDER)
        apply_updates(buf, _records(rows), capacity)
        version += 1
        state.update((json.dumps(list(buf.values())), version))
        yield _frame((int(key[0]), int(key[1])), buf, version)

    return updates.select(*KEY, *BAR, "received_at", "session").groupBy(*KEY).applyInPandasWithState(
        step, STREAM_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The buffer rows of the newest emitted version per key (at most ``capacity`` rows per version)."""
    newest = F.max("version").over(Window.partitionBy(*KEY))
    return snapshots.withColumn("_newest", newest).filter(F.col("version") == F.col("_newest")).drop(
        "_newest", "version")
