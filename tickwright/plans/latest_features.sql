-- Newest feature row per series at or before 2026-03-27 00:00 UTC, computed over full history.
WITH {{candle_history}},
b AS (
  SELECT *, close - lag(close) OVER s AS close_diff,
    last_value(close IGNORE NULLS) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf,
    list(close) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs,
    avg(close) OVER (s ROWS 19 PRECEDING) AS sma_20, lead(close) OVER s AS next_close
  FROM candle_history WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
), c AS (
  SELECT *, lag(cf) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS pcf FROM b
), r AS (
  SELECT *, CASE WHEN pcf IS NULL THEN 0.0 WHEN pcf = 0 AND cf <> 0 THEN NULL ELSE coalesce(cf / pcf - 1, 0.0) END AS ret FROM c
), f AS (
  SELECT symbol, timeframe, ts, close, sma_20,
    list_reduce(xs, lambda e, x: e + (2.0 / 21.0) * (x - e)) AS ema_20,
    list_reduce(xs, lambda e, x: e + (2.0 / 201.0) * (x - e)) AS ema_200,
    CASE WHEN avg(greatest(close_diff, 0)) OVER (s ROWS 13 PRECEDING) + avg(greatest(-close_diff, 0)) OVER (s ROWS 13 PRECEDING) = 0 THEN NULL
         ELSE 100 * avg(greatest(close_diff, 0)) OVER (s ROWS 13 PRECEDING)
              / (avg(greatest(close_diff, 0)) OVER (s ROWS 13 PRECEDING) + avg(greatest(-close_diff, 0)) OVER (s ROWS 13 PRECEDING)) END AS rsi_14,
    coalesce(stddev_samp(ret) OVER (s ROWS 9 PRECEDING), 0.0) AS volatility, next_close
  FROM r WINDOW s AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT * FROM f WHERE ts <= TIMESTAMPTZ '2026-03-27 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts DESC) = 1
