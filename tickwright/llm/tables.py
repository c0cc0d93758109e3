"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.session import ensure_utc, shared_dir

#: A table of at most this many narrow rows (tens of bytes each) may be broadcast.
BROADCAST_ROWS = 500_000


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table below ``folder``."""
    return ensure_utc(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only its own tasks.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast only when the counted ``rows`` prove ``df`` small; else leave the join to shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` is fast but changes other letters too, so it serves texts of
    one byte per character only.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to be new among the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
