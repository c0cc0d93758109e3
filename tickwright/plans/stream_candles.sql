-- One-minute bars from ticks that arrived at most ten minutes after their trade time.
WITH t AS (
  SELECT DISTINCT ON (tick_id) tick_id, active_id, ts, price, qty FROM ticks
  WHERE price > 0 AND NOT isnan(price) AND epoch_us(received_at) - epoch_us(ts) <= 600000000
)
SELECT active_id, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS ts,
       arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, tick_id)) AS close, sum(qty) AS volume, count(*) AS ticks
FROM t GROUP BY 1, 2
