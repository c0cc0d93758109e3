"""The socket log read as a stream.

Rows are validated exactly as in batch, however late they arrive.  Replays
repeat ``(session, seq)`` and are dropped when the decoded rows are read.  Each micro-batch is delivered through
``foreachBatch`` into a folder named after its batch id; a batch replayed
after a restart finds its committed output (a ``_SUCCESS`` marker) and is
skipped, and readers drop rows repeated across attempts, so each message
is delivered once and nothing already written is deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.schemas import WS_MESSAGES
from tickwright.session import ensure_utc
from tickwright.sources.messages import _parsed, _reason, _valid, vget


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw log files below ``path`` with the declared schema."""
    ensure_utc(spark)
    r = spark.readStream.schema(WS_MESSAGES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def decoded_stream(raw: DataFrame) -> DataFrame:
    """Valid messages and quarantined lines of a streaming log, replays included.

    Output has the decoded columns plus ``reason`` (NULL for valid rows).
    """
    p = _parsed(raw)
    ok = F.coalesce(_valid(), F.lit(False))
    return p.select(
        "session", "seq", "received_at", "raw",
        F.when(ok, F.col("name")).alias("name"),
        F.when(ok, vget("$.request_id")).alias("request_id"),
        F.when(ok, vget("$.microserviceName")).alias("microservice_name"),
        F.when(ok, F.expr("to_json(variant_get(v, '$.msg'))")).alias("msg"),
        F.when(~ok, _reason()).alias("reason"),
    )


def _committed(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matching the glob ``pattern`` exists (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def route_batches(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer: valid rows per message name, malformed rows to ``quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = os.path.join(out_dir, "messages", f"batch={batch_id}", "attempt=*", "_SUCCESS")
        if _committed(spark, done):
            return
        attempt = uuid.uuid4().hex[:12]
        batch = batch.persist()
        good = batch.filter(F.col("reason").isNull()).drop("reason", "raw")
        bad = batch.filter(F.col("reason").isNotNull()).select("session", "seq", "received_at", "raw", "reason")
        bad.write.mode("errorifexists").parquet(
            os.path.join(out_dir, "quarantine", f"batch={batch_id}", f"attempt={attempt}"))
        good.write.mode("errorifexists").partitionBy("name").parquet(
            os.path.join(out_dir, "messages", f"batch={batch_id}", f"attempt={attempt}"))
        batch.unpersist()
    return write


def run_decoder(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the routed decoding stream; returns the query."""
    stream = decoded_stream(read_log_stream(spark, source, max_files_per_trigger))
    w = stream.writeStream.foreachBatch(route_batches(out_dir)).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start() if available_now else w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_routed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decoded rows written by :func:`run_decoder`, all batches together, each message once."""
    df = spark.read.parquet(os.path.join(out_dir, "messages")).drop("batch", "attempt")
    return df.dropDuplicates(["session", "seq"])


def latest_stream(rows: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Latest row per key in arrival order for a streaming frame (use update output mode)."""
    order = F.struct("received_at", "session", "seq")
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_l"))
    return g.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])


def deliver_deals(spark: SparkSession, source: str, names: DataFrame, sink: Callable[[DataFrame, int], None],
                  checkpoint: str, max_files_per_trigger: int | None = None, active_id: int | None = None,
                  product: str | None = None):
    """Stream the three live deal feeds and hand each micro-batch to ``sink(batch, batch_id)``.

    The state remembers every ``(session, seq)`` of a deal, so replays are
    dropped and late deals are not.  The checkpoint records which batches
    were delivered, so with a sink that is idempotent per
    ``batch_id`` every deal reaches it once, across restarts.  ``names`` is
    the (small) asset-name table joined to every batch.
    """
    from tickwright.plans.message_log import DEAL_FEEDS, deals

    raw = read_log_stream(spark, source, max_files_per_trigger)
    p = _parsed(raw).filter(_valid() & F.col("name").isin(DEAL_FEEDS))
    p = p.dropDuplicates(["session", "seq"])
    d = deals(p.select("session", "seq", "received_at", "name", "v"), names)
    if active_id is not None:
        d = d.filter(F.col("active_id") == active_id)
    if product is not None:
        d = d.filter(F.col("product") == product)
    d = d.select("session", "seq", "feed", "active_id", "asset_name", "product", "direction", "amount",
                 "user_id", "country_id", "created_at")
    q = d.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
