"""Option expiry arithmetic on epoch seconds (UTC), as column expressions.

``t`` is the order time in whole epoch seconds and ``d`` the duration in
minutes.  Turbo and binary expiries are chosen from a candidate list: five
minute marks starting at the first minute more than 30 s away, then fifty
quarter-hours starting at the first quarter-hour more than 300 s away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MARKS = 5
QUARTER_MARKS = 50


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def first_minute_mark(t) -> Column:
    return (F.floor((_c(t) + 30) / 60) + 1) * 60


def first_quarter_mark(t) -> Column:
    return (F.floor((_c(t) + 300) / 900) + 1) * 900


def expiry_candidates(t, quarters: int = QUARTER_MARKS) -> Column:
    """The candidate expiries in order: 5 minute marks, then ``quarters`` quarter-hours."""
    m0 = first_minute_mark(t).cast("long")
    q0 = first_quarter_mark(t).cast("long")
    minutes = F.sequence(m0, m0 + F.lit(60 * (MINUTE_MARKS - 1)), F.lit(60).cast("long"))
    quarter = F.sequence(q0, q0 + F.lit(900 * (quarters - 1)), F.lit(900).cast("long"))
    return F.concat(minutes, quarter)


def nearest_expiry(t, d) -> Column:
    """Struct ``(gap, idx, expiry)`` of the candidate nearest ``t + 60 d``, the first on ties."""
    target = _c(t) + _c(d).cast("long") * 60
    cands = expiry_candidates(t)
    scored = F.transform(cands, lambda c, i: F.struct(F.abs(c - target).alias("gap"), i.alias("idx"), c.alias("expiry")))
    return F.array_min(scored)


def option_type_of(idx: Column) -> Column:
    """3 (turbo) for one of the first five candidates, else 1 (binary)."""
    return F.when(idx < MINUTE_MARKS, F.lit(3)).otherwise(F.lit(1))


def ladder(t) -> Column:
    """Sixteen ``(label, expiry)`` pairs: minute marks 1..5 and quarter-hours 15..165."""
    cands = F.slice(expiry_candidates(t, 11), 1, 16)
    return F.transform(cands, lambda c, i: F.struct(
        F.when(i < MINUTE_MARKS, i + 1).otherwise((i - MINUTE_MARKS + 1) * 15).cast("int").alias("label"),
        c.alias("expiry")))


def digital_order_expiry(t, d) -> Column:
    """Order rule: the turbo rule when ``d = 1``; else the first minute ``m >= (t+90) div 60``
    whose minute of the hour divides by ``d``."""
    tt, dd = _c(t).cast("long"), _c(d).cast("long")
    m0 = F.floor((tt + 90) / 60)
    mm = F.pmod(m0, F.lit(60))
    up = F.ceil(mm / dd) * dd
    m = F.when(up >= 60, (F.floor(m0 / 60) + 1) * 60).otherwise(m0 - mm + up)
    return F.when(dd == 1, nearest_expiry(tt, dd)["expiry"]).otherwise(m * 60)


def digital_strike_expiry(t, d) -> Column:
    """Strike-list rule: the next ``d``-minute mark, one more period if under 10 s away."""
    tt, p = _c(t).cast("long"), _c(d).cast("long") * 60
    e = (F.floor(tt / p) + 1) * p
    return F.when(e - tt < 10, e + p).otherwise(e)
