"""Digital instrument ids: the two id forms and what a recorded id says."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_CODE = r"^do(\d+)A(\d{8})D(\d{4})00T(\d+)M([CP])SPT$"
OLD_CODE = r"^do(.+)(\d{12})PT(\d+)M([CP])SPT$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def side_letter(direction) -> Column:
    """``C`` for call, ``P`` for put (trimmed, any case), else NULL."""
    d = F.lower(F.trim(_c(direction)))
    return F.when(d == "call", "C").when(d == "put", "P")


def old_code(name, expiry, minutes, side) -> Column:
    """``do{name}{yyyyMMddHHmm}PT{d}M{side}SPT``."""
    return F.concat(F.lit("do"), _c(name), F.date_format(_c(expiry), "yyyyMMddHHmm"), F.lit("PT"),
                    _c(minutes).cast("string"), F.lit("M"), _c(side), F.lit("SPT"))


def new_code(active_id, expiry, minutes, side) -> Column:
    """``do{id}A{yyyyMMdd}D{HHmm}00T{d}M{side}SPT``."""
    e = _c(expiry)
    return F.concat(F.lit("do"), _c(active_id).cast("string"), F.lit("A"), F.date_format(e, "yyyyMMdd"), F.lit("D"),
                    F.date_format(e, "HHmm"), F.lit("00T"), _c(minutes).cast("string"), F.lit("M"), _c(side),
                    F.lit("SPT"))


def recorded_side(instrument_id) -> Column:
    iid = _c(instrument_id)
    letter = F.when(iid.rlike(NEW_CODE), F.regexp_extract(iid, NEW_CODE, 5)).when(
        iid.rlike(OLD_CODE), F.regexp_extract(iid, OLD_CODE, 4))
    return F.when(letter == "C", "call").when(letter == "P", "put")


def recorded_minutes(instrument_id) -> Column:
    iid = _c(instrument_id)
    return F.when(iid.rlike(NEW_CODE), F.regexp_extract(iid, NEW_CODE, 4)).when(
        iid.rlike(OLD_CODE), F.regexp_extract(iid, OLD_CODE, 3)).cast("int")
