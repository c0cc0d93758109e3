"""Exponential moving averages without a per-series Python loop.

The recurrence ``e[t] = e[t-1] + a (x[t] - e[t-1])`` with ``e[0] = x[0]`` has
no window-frame form, and collecting a whole series into one task does not
scale.  We split each series into time blocks of a few hundred bars and use
three Spark steps:

1. Inside a block (partitioned by series and block), with ``r = 1 - a`` and
   ``j`` the row's place in the block, the block-local average started from
   zero is ``r^j * sum_{i<=j} a x_i r^-i``: a running-sum window.  Blocks are
   short enough that ``r^-j`` stays far inside double range.
2. Each block is summarised by its length ``n`` and its local end value
   ``L``; the value carried into block ``b`` is ``E_b = r^n E_{b-1} + L_b``,
   a fold over the (few) block summaries of a series.  The first block
   starts from ``x[0]``, which makes ``e[0] = x[0]``.
3. Every row adds the carried value: ``e = local + r^(j+1) E_{b-1}``.

Every earlier bar counts; nothing is truncated.  The only group that holds
a whole series is the list of block summaries, one entry per few hundred bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPANS = (5, 10, 20, 50, 100, 200)
BLOCK_BARS = 256


def _alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def add_ema(df: DataFrame, keys: Sequence[str], bar_seconds, spans: Sequence[int] = DEFAULT_SPANS,
            value: str = "close", order: str = "ts", prefix: str = "ema_",
            block_bars: int = BLOCK_BARS, seed: DataFrame | None = None) -> DataFrame:
    """Append ``{prefix}{span}`` columns holding the EMA of ``value`` per series.

    ``bar_seconds`` (an int or a column such as ``timeframe``) sizes the time
    blocks: a block spans ``block_bars`` bars of that length.  ``seed``, if
    given, holds per series the EMA value just before the first row
    (columns ``seed_{span}``), which continues an earlier run exactly.
    """
    keys = list(keys)
    bs = F.lit(int(bar_seconds)) if isinstance(bar_seconds, int) else (
        F.col(bar_seconds) if isinstance(bar_seconds, str) else bar_seconds)
    block_us = bs.cast("long") * F.lit(block_bars * 1_000_000)
    us = F.unix_micros(F.col(order))
    d = df.withColumn("_blk", (us - F.pmod(us, block_us)) / block_us)
    d = d.withColumn("_blk", F.col("_blk").cast("long"))
    wb = Window.partitionBy(*keys, "_blk").orderBy(order)
    run = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_j", (F.row_number().over(wb) - 1).cast("double"))
    x = F.col(value).cast("double")
    d = d.withColumns({f"_s{p}": F.sum(F.lit(_alpha(p)) * x * F.pow(F.lit(1.0 - _alpha(p)), -F.col("_j"))).over(run)
                       for p in spans})
    d = d.withColumns({f"_l{p}": F.pow(F.lit(1.0 - _alpha(p)), F.col("_j")) * F.col(f"_s{p}") for p in spans})
    d = d.drop(*[f"_s{p}" for p in spans])

    summary = d.groupBy(*keys, "_blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(x, "_j").alias("_x0"),
        *[F.max_by(f"_l{p}", "_j").alias(f"_L{p}") for p in spans],
    )
    per_series = summary.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_blk", "_n", "_x0", *[f"_L{p}" for p in spans]))).alias("_b")
    )
    if seed is not None:
        per_series = per_series.join(seed.select(*keys, *[f"seed_{p}" for p in spans]), keys, "left")
    else:
        per_series = per_series.select("*", *[F.lit(None).cast("double").alias(f"seed_{p}") for p in spans])
    carried = [_carry_fold(p) for p in spans]
    fields = ", ".join([f"'_E{p}', c{p}[i]" for p in spans])
    per_series = per_series.select(*keys, "_b", *[c.alias(f"c{p}") for p, c in zip(spans, carried)])
    blocks = per_series.select(*keys, F.expr(
        f"inline(transform(_b, (x, i) -> named_struct('_blk', x._blk, {fields})))"))
    out = d.join(blocks, keys + ["_blk"], "left")
    out = out.withColumns({f"{prefix}{p}": F.col(f"_l{p}") + F.pow(F.lit(1.0 - _alpha(p)), F.col("_j") + 1) * F.col(f"_E{p}")
                           for p in spans})
    drop = ["_blk", "_j"] + [f"_l{p}" for p in spans] + [f"_E{p}" for p in spans]
    return out.drop(*drop)


def _carry_fold(span: int) -> Column:
    """Values carried into each block, in block order (first block gets the seed or ``x[0]``)."""
    r = 1.0 - _alpha(span)
    return F.expr(
        f"aggregate(_b, named_struct('e', coalesce(seed_{span}, _b[0]._x0), 'o', cast(array() as array<double>)), "
        f"(acc, x) -> named_struct('e', acc.e * pow({r!r}D, x._n) + x._L{span}, 'o', concat(acc.o, array(acc.e))), "
        "acc -> acc.o)"
    )
