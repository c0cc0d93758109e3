-- Closed, deduplicated fetched bars against tick bars of the same asset, size and start.
WITH fb AS (
  SELECT active_id, size, to_timestamp(start_epoch) AS ts, close AS close_feed FROM feed_candles
  WHERE end_epoch <= epoch_us(received_at) / 1e6
  QUALIFY row_number() OVER (PARTITION BY active_id, size, start_epoch ORDER BY received_at, page, request_id) = 1
), t AS (
  SELECT DISTINCT ON (tick_id) tick_id, active_id, ts, price FROM ticks WHERE price > 0 AND NOT isnan(price)
), sizes AS (SELECT DISTINCT active_id, size FROM fb),
tb AS (
  SELECT t.active_id, s.size, to_timestamp(floor(epoch_us(t.ts) / 1e6 / s.size) * s.size) AS ts,
         arg_max(price, (t.ts, tick_id)) AS close_ticks, count(*) AS ticks
  FROM t JOIN sizes s USING (active_id) GROUP BY 1, 2, 3
)
SELECT fb.active_id, fb.size, fb.ts, close_feed, close_ticks,
       CASE WHEN close_feed = 0 THEN NULL ELSE close_ticks / close_feed - 1 END AS rel_diff, ticks
FROM fb JOIN tb USING (active_id, size, ts)
