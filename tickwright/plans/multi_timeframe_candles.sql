-- Tick candles for the nineteen broker bar sizes; bucket start = epoch - epoch mod size.
WITH t AS (
  SELECT DISTINCT ON (tick_id) tick_id, active_id, ts, price, qty
  FROM ticks WHERE price > 0 AND NOT isnan(price)
), s AS (
  SELECT unnest([1, 5, 10, 15, 30, 60, 120, 300, 600, 900, 1800, 3600, 7200, 14400, 28800,
                 43200, 86400, 604800, 2592000]) AS size
), e AS (
  SELECT t.*, s.size, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS sec FROM t CROSS JOIN s
)
SELECT active_id, size, to_timestamp(sec - sec % size) AS ts,
       arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, tick_id)) AS close, sum(qty) AS volume, count(*) AS ticks
FROM e GROUP BY active_id, size, sec - sec % size
