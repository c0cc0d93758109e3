"""The recorded broker socket log: validation, replay removal and routing.

Each raw line is parsed once into Spark's VARIANT type (``try_parse_json``),
so every later field access is a JVM-side path lookup, not a re-parse and
not Python.  A line is valid when it parses as a JSON object whose ``name``
is a non-empty string.  Replays repeat ``(session, seq)`` with identical
content; they are removed after the cheap name filter, so a job that reads
one message kind only shuffles that kind.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL = ["received_at", "session", "seq"]


def arrival_order() -> Column:
    """Total arrival order of the log: received_at, then session, then seq."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def vget(path: str, type_: str = "string", col: str = "v") -> Column:
    """Typed field of the parsed message (NULL when missing or not convertible)."""
    return F.expr(f"try_variant_get({col}, '{path}', '{type_}')")


def _parsed(ws: DataFrame) -> DataFrame:
    v = F.expr("try_parse_json(raw)")
    out = ws.withColumn("v", v)
    name_type = F.expr("schema_of_variant(variant_get(v, '$.name'))")
    return out.withColumn("_name_type", name_type).withColumn("name", vget("$.name"))


def _reason() -> Column:
    raw = F.col("raw")
    return (
        F.when(raw.isNull() | (F.trim(raw) == ""), F.lit("empty"))
        .when(F.col("v").isNull(), F.lit("not_json"))
        .when(F.trim(raw) == "null", F.lit("null"))
        .when(~F.expr("schema_of_variant(v)").startswith("OBJECT"), F.lit("not_object"))
        .when(F.col("_name_type").isNull(), F.lit("missing_name"))
        .when(F.col("_name_type") != "STRING", F.lit("name_not_string"))
        .when(F.col("name") == "", F.lit("empty_name"))
    )


def _valid() -> Column:
    return (F.col("_name_type") == "STRING") & (F.col("name") != "")


def messages(ws: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Valid messages, replays removed, optionally only the given names.

    Columns: session, seq, received_at, name, request_id, microservice_name,
    and ``v``, the parsed message as VARIANT.
    """
    p = _parsed(ws).filter(_valid())
    if names is not None:
        p = p.filter(F.col("name").isin(list(names)))
    p = p.dropDuplicates(["session", "seq"])
    return p.select(
        "session", "seq", "received_at", "name",
        vget("$.request_id").alias("request_id"),
        vget("$.microserviceName").alias("microservice_name"),
        "v",
    )


@dataclass
class DecodedLog:
    messages: DataFrame
    quarantine: DataFrame


def decode_log(ws: DataFrame) -> DecodedLog:
    """Clean message rows (``msg`` as JSON text) and the quarantined lines with a reason."""
    p = _parsed(ws).dropDuplicates(["session", "seq"])
    good = p.filter(_valid()).select(
        "session", "seq", "received_at", "name",
        vget("$.request_id").alias("request_id"),
        vget("$.microserviceName").alias("microservice_name"),
        F.expr("to_json(variant_get(v, '$.msg'))").alias("msg"),
    )
    bad = p.filter(~F.coalesce(_valid(), F.lit(False))).select(
        "session", "seq", "received_at", "raw", _reason().alias("reason"))
    return DecodedLog(good, bad)


def write_routed(decoded: DataFrame, path: str) -> None:
    """One table per message name (a ``name=`` partition each)."""
    decoded.repartition("name").write.mode("errorifexists").partitionBy("name").parquet(path)


def latest(df: DataFrame, keys: list[str], cols: list[str], order: Column | None = None) -> DataFrame:
    """Latest row per key in arrival order, keeping ``cols``.

    A hash aggregate with map-side partial aggregation: a hot key never
    lands whole in one task.
    """
    order = order if order is not None else arrival_order()
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_l"))
    return g.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])
