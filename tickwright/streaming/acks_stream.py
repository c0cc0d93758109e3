"""Order replies matched to requests as two streams.

Requests and replies are both streams with watermarks.  A left outer
stream-stream join on the request id with the 5 s reply window keeps each
request in state only until the watermark passes its window; the first
reply in arrival order is then taken by an append-mode aggregate, so every
request is emitted once, as accepted, rejected or timed out.

Requests and replies that arrive behind the watermark, and requests it has
not passed yet, are settled after each run: rows of the batch job that the
output lacks or has otherwise are written beside it, and readers take them
first.  The output then equals that of the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.schemas import OPTION_ORDERS
from tickwright.sources.messages import _parsed, _valid, messages, vget
from tickwright.streaming.log_stream import _committed, read_log_stream

ACK_COLUMNS = ["request_id", "status", "order_id", "reason", "latency_ms"]
REPLY_NAMES = ["option", "digital-option-placed", "order-placed-temp"]


def acks_stream(orders: DataFrame, raw_log: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Streaming ``(request_id, status, order_id, reason, latency_ms)`` from an order and a log stream."""
    o = orders.withWatermark("sent_at", delay).dropDuplicatesWithinWatermark(["request_id"]) \
        .select("request_id", "sent_at")
    rep = _parsed(raw_log).filter(_valid() & F.col("name").isin(REPLY_NAMES)) \
        .withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["session", "seq"]) \
        .select(vget("$.request_id").alias("_rid"), "received_at", "session", "seq",
                vget("$.msg.id", "bigint").alias("reply_id"), vget("$.msg.message").alias("reply_message"))
    cond = ((F.col("request_id") == F.col("_rid")) & (F.col("received_at") >= F.col("sent_at"))
            & (F.col("received_at") <= F.col("sent_at") + F.expr("INTERVAL 5 SECONDS")))
    j = o.join(rep, cond, "leftOuter")
    first = j.groupBy("request_id", "sent_at").agg(F.min_by(
        F.struct("reply_id", "reply_message", "received_at"), F.struct("received_at", "session", "seq")).alias("_r"))
    status = (F.when(F.col("_r.reply_id").isNotNull(), "accepted")
              .when(F.col("_r.reply_message").isNotNull(), "rejected").otherwise("timeout"))
    latency = F.floor((F.unix_micros("_r.received_at") - F.unix_micros("sent_at")) / 1000).cast("long")
    return first.select("request_id", "sent_at", status.alias("status"),
                        F.when(status == "accepted", F.col("_r.reply_id")).alias("order_id"),
                        F.when(status == "rejected", F.col("_r.reply_message")).alias("reason"),
                        F.when(status != "timeout", latency).alias("latency_ms"))


def run_acks(spark: SparkSession, orders_path: str, log_path: str, out_dir: str, checkpoint: str,
             max_files_per_trigger: int | None = None):
    """Match all orders and log files that are there, then settle what the stream could not; returns the query.

    Read the result with :func:`read_acks`.
    """
    raw_log = read_log_stream(spark, log_path, max_files_per_trigger)
    orders = spark.readStream.schema(OPTION_ORDERS)
    if max_files_per_trigger:
        orders = orders.option("maxFilesPerTrigger", max_files_per_trigger)
    q = acks_stream(orders.parquet(orders_path), raw_log).select(*ACK_COLUMNS).writeStream.outputMode("append") \
        .format("parquet").option("path", os.path.join(out_dir, "streamed")) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    settle_acks(spark.read.schema(OPTION_ORDERS).parquet(orders_path), spark.read.schema(raw_log.schema).parquet(log_path), out_dir)
    return q


def settle_acks(orders: DataFrame, raw_log: DataFrame, out_dir: str) -> None:
    """Write the batch rows that the output lacks or has otherwise, as one more run of settled rows."""
    from tickwright.plans.orders import order_acks

    want = order_acks(orders.dropDuplicates(["request_id"]), messages(raw_log, REPLY_NAMES)).select(*ACK_COLUMNS)
    have = _versions(orders.sparkSession, out_dir)
    run = (have.agg(F.max("run")).first()[0] or 0) + 1
    want.subtract(_newest(have)).write.mode("errorifexists").parquet(os.path.join(out_dir, "settled", f"run={run}"))


def _versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Streamed rows as run 0, and settled rows with the number of their run."""
    schema = "request_id string, status string, order_id long, reason string, latency_ms long"
    rows = spark.read.schema(schema).parquet(os.path.join(out_dir, "streamed")).withColumn("run", F.lit(0))
    if _committed(spark, os.path.join(out_dir, "settled", "run=*")):
        rows = rows.unionByName(spark.read.schema(f"{schema}, run int").parquet(os.path.join(out_dir, "settled")))
    return rows


def _newest(versions: DataFrame) -> DataFrame:
    newest = versions.groupBy("request_id").agg(F.max_by(F.struct(*ACK_COLUMNS[1:]), "run").alias("_r"))
    return newest.select("request_id", "_r.*")


def read_acks(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per request written by :func:`run_acks`, as last settled."""
    return _newest(_versions(spark, out_dir))
