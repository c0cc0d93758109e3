"""Asset-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_prefix(name) -> Column:
    """Drop everything up to and including the first dot: ``front.EURUSD`` -> ``EURUSD``."""
    return F.regexp_replace(_col(name), r"^[^.]*\.", "")


def second_token(name) -> Column:
    """Second dot-separated token, the key binary and turbo catalogs use for a name."""
    return F.element_at(F.split(_col(name), r"\."), 2)


def norm_symbol(symbol) -> Column:
    """Trimmed, upper-case symbol as sent by the feed."""
    return F.upper(F.trim(_col(symbol)))
