"""tickwright: market time-series analytics on Spark.

Turns trade ticks and recorded broker feed messages into clean candles,
computes technical indicators over many symbols at once, prepares
normalised sliding-window datasets, trains and scores small sequence
forecasters on executors, and analyses quotes, expiries, orders and
settlements.  Every operator takes and returns lazy DataFrames.
"""

from tickwright.session import build_session, ensure_utc, shared_dir

__all__ = ["build_session", "ensure_utc", "shared_dir"]
