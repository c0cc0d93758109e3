-- Arrival lag statistics per asset over distinct ticks.
WITH t AS (
  SELECT DISTINCT ON (tick_id) active_id,
         CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000) AS BIGINT) AS lag
  FROM ticks
)
SELECT active_id, count(*) AS ticks, count(*) FILTER (WHERE lag > 30000) AS late_30s,
       count(*) FILTER (WHERE lag > 600000) AS late_10m, max(lag) AS max_lag_ms,
       count(*) FILTER (WHERE lag < 0) AS negative
FROM t GROUP BY active_id
