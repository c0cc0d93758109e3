-- Hourly tick candles with 20-bar SMA, close change, 14-bar simple-mean RSI and next close.
WITH t AS (
  SELECT DISTINCT ON (tick_id) tick_id, active_id, ts, price, qty
  FROM ticks WHERE price > 0 AND NOT isnan(price)
), b AS (
  SELECT active_id, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS ts,
         arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, tick_id)) AS close, sum(qty) AS volume
  FROM t GROUP BY 1, 2
), d AS (
  SELECT *, close - lag(close) OVER (PARTITION BY active_id ORDER BY ts) AS close_diff,
         avg(close) OVER (PARTITION BY active_id ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
         lead(close) OVER (PARTITION BY active_id ORDER BY ts) AS next_close
  FROM b
), r AS (
  SELECT *,
    avg(CASE WHEN close_diff IS NOT NULL THEN greatest(close_diff, 0) END)
      OVER (PARTITION BY active_id ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS u,
    avg(CASE WHEN close_diff IS NOT NULL THEN greatest(-close_diff, 0) END)
      OVER (PARTITION BY active_id ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS dn
  FROM d
)
SELECT active_id, ts, open, high, low, close, volume, sma_20, close_diff,
       CASE WHEN u + dn = 0 THEN NULL ELSE 100 * u / (u + dn) END AS rsi_14, next_close
FROM r
