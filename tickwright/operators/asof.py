"""As-of join: for each left row, the latest right row of the same key at or before it.

Spark has no as-of join operator.  Partitioning the union of both sides by
the key alone would put a hot key (a busy asset or connection) in one task,
so the order axis is cut into buckets:

1. Inside each ``(key, bucket)`` the union of both sides is ordered and the
   last right value is carried forward (``last(..., ignorenulls)``).
2. Left rows with no right row earlier in their own bucket take the newest
   right row of the closest earlier bucket.  That comes from one summary
   row per right ``(key, bucket)``, carried forward over bucket summaries
   only, which are few per key.

An optional tolerance drops matches older than ``tolerance`` order units.
Right rows sort before left rows at equal order values, so "at or before"
includes ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_t: str, right_t: str,
              value_cols: Sequence[str], bucket: int, tolerance: int | None = None,
              right_tiebreak: Sequence[str] = (), strict: bool = False, prefix: str = "") -> DataFrame:
    """Add ``prefix + value_cols`` from the latest right row with ``right_t <= left_t``.

    ``left_t`` and ``right_t`` are numeric order columns (epoch microseconds,
    sequence numbers, ...); ``bucket`` is the bucket width in the same units.
    ``right_tiebreak`` orders right rows that share ``right_t``.  With
    ``strict`` a right row must come strictly before the left row.
    """
    by = list(by)
    vals = list(value_cols)
    rstruct = F.struct(F.col(right_t).alias("_t"), *[F.col(c).alias(c) for c in vals])
    rtype = right.select(rstruct).schema[0].dataType
    lcols = list(left.columns)
    ltype = left.select(F.struct(*lcols)).schema[0].dataType
    kind_r, kind_l = (1, 0) if strict else (0, 1)
    tb_cols = [f"_tb{i}" for i, _ in enumerate(right_tiebreak)]
    L = left.select(*by, F.col(left_t).cast("long").alias("_ord"), F.struct(*lcols).alias("_lrow"),
                    F.lit(kind_l).alias("_kind"), F.lit(None).cast(rtype).alias("_v"))
    R = right.select(*by, F.col(right_t).cast("long").alias("_ord"), F.lit(None).cast(ltype).alias("_lrow"),
                     F.lit(kind_r).alias("_kind"), rstruct.alias("_v"),
                     *[F.col(c).alias(t) for c, t in zip(right_tiebreak, tb_cols)])
    for c, t in zip(right_tiebreak, tb_cols):
        L = L.withColumn(t, F.lit(None).cast(R.schema[t].dataType))
    bucket_of = F.floor(F.col("_ord") / F.lit(bucket)).cast("long")
    U = L.unionByName(R).withColumn("_b", bucket_of)
    order = [F.col("_ord"), F.col("_kind"), *[F.col(c) for c in tb_cols]]
    w_in = Window.partitionBy(*by, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = U.withColumn("_m", F.last("_v", ignorenulls=True).over(w_in)).filter(F.col("_lrow").isNotNull()) \
        .select(*by, "_b", "_ord", "_lrow", "_m")

    summ = R.withColumn("_b", bucket_of).groupBy(*by, "_b").agg(
        F.max_by("_v", F.struct("_ord", *tb_cols)).alias("_s"))
    lb = inside.filter(F.col("_m").isNull()).select(*by, "_b").distinct()
    SU = summ.select(*by, "_b", "_s", F.lit(0).alias("_lk")).unionByName(
        lb.select(*by, "_b", F.lit(None).cast(summ.schema["_s"].dataType).alias("_s"), F.lit(1).alias("_lk")))
    w_b = Window.partitionBy(*by).orderBy(F.col("_b"), F.col("_lk").desc()).rowsBetween(Window.unboundedPreceding, 0)
    prev = SU.withColumn("_p", F.last("_s", ignorenulls=True).over(w_b)).filter(F.col("_lk") == 1) \
        .select(*by, "_b", "_p")
    matched = inside.join(prev, by + ["_b"], "left").withColumn("_hit", F.coalesce("_m", "_p"))
    if tolerance is not None:
        matched = matched.withColumn(
            "_hit", F.when(F.col("_ord") - F.col("_hit._t") <= F.lit(tolerance), F.col("_hit")))
    return matched.select(*[F.col(f"_lrow.{c}").alias(c) for c in lcols],
                          *[F.col(f"_hit.{c}").alias(prefix + c) for c in vals])


def micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))
