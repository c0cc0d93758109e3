-- Newest 100 bars at or before 2026-03-29 00:00 UTC per series, n = 1 for the newest.
WITH {{candle_history}}
SELECT symbol, timeframe, ts, CAST(n AS INTEGER) AS n, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts DESC) AS n
  FROM candle_history WHERE ts <= TIMESTAMPTZ '2026-03-29 00:00:00+00') WHERE n <= 100
