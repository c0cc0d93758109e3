-- One-minute tick closes with EMAs for spans 5..200 (quadratic list fold; for tests only).
WITH t AS (
  SELECT DISTINCT ON (tick_id) tick_id, active_id, ts, price
  FROM ticks WHERE price > 0 AND NOT isnan(price)
), b AS (
  SELECT active_id, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS ts,
         arg_max(price, (ts, tick_id)) AS close
  FROM t GROUP BY 1, 2
), l AS (
  SELECT active_id, ts, close,
         list(close) OVER (PARTITION BY active_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs
  FROM b
)
SELECT active_id, ts, close,
  list_reduce(xs, lambda e, x: e + (2.0 / 6.0) * (x - e)) AS ema_5,
  list_reduce(xs, lambda e, x: e + (2.0 / 11.0) * (x - e)) AS ema_10,
  list_reduce(xs, lambda e, x: e + (2.0 / 21.0) * (x - e)) AS ema_20,
  list_reduce(xs, lambda e, x: e + (2.0 / 51.0) * (x - e)) AS ema_50,
  list_reduce(xs, lambda e, x: e + (2.0 / 101.0) * (x - e)) AS ema_100,
  list_reduce(xs, lambda e, x: e + (2.0 / 201.0) * (x - e)) AS ema_200
FROM l
