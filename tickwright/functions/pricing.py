"""Quote and payout arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def profit_from_ask(ask) -> Column:
    """Profit percentage of an option bought at ``ask``: ``(100 - ask) * 100 / ask``.

    NULL when the ask is NULL or 0 (``try_divide`` keeps ANSI mode from failing).
    """
    a = _col(ask).cast("double")
    return F.when(a == 0, F.lit(None).cast("double")).otherwise(F.try_divide((F.lit(100.0) - a) * 100.0, a))


def payout_from_commission(commission) -> Column:
    """Payout ratio of a binary or turbo option: ``(100 - commission) / 100``."""
    return (F.lit(100.0) - _col(commission).cast("double")) / F.lit(100.0)


def truncate_int(x) -> Column:
    """Truncate a double toward zero to an int (the cast does exactly that)."""
    return _col(x).cast("double").cast("int")
