"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["ticks", "feed_candles", "stored_candles", "ws_messages", "option_orders",
               "instrument_catalog", "traders", "countries", "price_alerts", "run_reports"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd`` ...) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import decimal
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel=1e-7, abs_=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    try:
        import datetime as dt
        if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
            return a.replace(tzinfo=None) == b.replace(tzinfo=None)
        if isinstance(a, dt.date) != isinstance(b, dt.date) or isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            def day(v):
                if isinstance(v, dt.datetime):
                    return v.date() if v.time() == dt.time(0) else None
                return v if isinstance(v, dt.date) else None
            return day(a) is not None and day(a) == day(b)
        if isinstance(a, dt.date) and isinstance(b, dt.date):
            return a == b
    except Exception:
        pass
    return str(a) == str(b) if type(a) is not type(b) else a == b


def to_rows(pdf: pd.DataFrame, key: list[str]) -> list[tuple]:
    pdf = pdf.copy()
    for c in pdf.columns:
        if isinstance(pdf[c].dtype, pd.DatetimeTZDtype):
            pdf[c] = pdf[c].dt.tz_convert("UTC").dt.tz_localize(None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    idx = [list(pdf.columns).index(k) for k in key]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in (r[i] for i in idx)))


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str], rel=1e-7, abs_=1e-7):
    """Return a list of mismatch descriptions (empty when equal)."""
    problems = []
    cols = list(spark_pdf.columns)
    if [c.lower() for c in cols] != [c.lower() for c in duck_pdf.columns]:
        problems.append(f"columns differ: {cols} vs {list(duck_pdf.columns)}")
        return problems
    duck_pdf.columns = cols
    a, b = to_rows(spark_pdf, key), to_rows(duck_pdf, key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if not _close(x, y, rel, abs_):
                problems.append(f"{c}: {x!r} vs {y!r} in {ra[:4]} / {rb[:4]}")
                break
        if len(problems) > 5:
            break
    return problems
