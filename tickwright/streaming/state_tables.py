"""State and output of a stream as Parquet tables, written after each micro-batch.

A micro-batch writes its state (small tables that replace those before) and its
log (rows added for good), and then commits both with one marker file.  Readers
see committed batches only, so they can query the newest state while the stream
runs.  After a restart Spark repeats the last batch: if it was committed it is
skipped, and if not, it starts again from the state before it.
"""

from __future__ import annotations

import math
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: States that this run has written and keeps, for readers that still use an older one.
KEPT_STATES = 5
#: Rows of a state table that go into one file.
FILE_ROWS = 500_000


class StateTables:
    """The tables of one stream below ``path``, which every executor can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.own = spark, path, []

    def _files(self, path: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def commits(self) -> dict[int, str]:
        """The committed attempt of each micro-batch, by batch number."""
        path, files = self._files(os.path.join(self.path, "commits", "*"))
        names = [status.getPath().getName() for status in files.globStatus(path) or []]
        return {int(m[1]): m[2] for m in (re.fullmatch(r"(\d+)\.(\w+)", name) for name in sorted(names)) if m}

    def commit(self, batch: int, state: dict[str, DataFrame], log: dict[str, DataFrame]) -> None:
        """Write the tables of a micro-batch and make them visible together."""
        attempt = uuid.uuid4().hex[:12]
        folder = os.path.join(self.path, "state", f"{batch}.{attempt}")
        for name, table in state.items():
            # Only rows of the state reach the tasks that write it, not the micro-batch that they are picked from.
            table = table.persist()
            table.repartition(max(1, math.ceil(table.count() / FILE_ROWS))).write.parquet(os.path.join(folder, name))
            table.unpersist()
        for name, table in log.items():
            table.write.parquet(os.path.join(self.path, "log", name, f"{batch}.{attempt}"))
        path, files = self._files(os.path.join(self.path, "commits", f"{batch}.{attempt}"))
        files.create(path, False).close()
        self.own.append(folder)
        if len(self.own) > KEPT_STATES:
            old, files = self._files(self.own.pop(0))
            files.delete(old, True)

    def state(self, name: str, schema: str | T.StructType) -> DataFrame:
        """The newest committed state table of that name; empty before the first commit."""
        done = self.commits()
        if not done:
            return self.spark.createDataFrame([], schema)
        batch = max(done)
        return self.spark.read.schema(schema).parquet(os.path.join(self.path, "state", f"{batch}.{done[batch]}", name))

    def log(self, name: str, schema: str | T.StructType) -> DataFrame:
        """All committed log rows of that name."""
        paths = [os.path.join(self.path, "log", name, f"{batch}.{attempt}") for batch, attempt in self.commits().items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def run_batches(stream: DataFrame, tables: StateTables, step, checkpoint: str, available_now: bool = True):
    """Call ``step(batch, number)`` for each micro-batch that is not committed yet; returns the streaming query.

    With ``available_now`` the call returns when all that has arrived is
    done, else the stream goes on in the background.
    """
    def once(batch: DataFrame, number: int) -> None:
        if number not in tables.commits():
            step(batch, number)

    writer = stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query
