-- First tick after creation (and before deletion) that touches or crosses each live alert's level.
WITH t AS (
  SELECT DISTINCT ON (tick_id) tick_id, active_id, ts, price FROM ticks
  WHERE price > 0 AND NOT isnan(price)
), p AS (
  SELECT *, lag(price) OVER (PARTITION BY active_id ORDER BY ts, tick_id) AS prev FROM t
), hits AS (
  SELECT a.alert_id, a.active_id, p.ts AS fired_at, p.tick_id, p.price
  FROM price_alerts a JOIN p ON p.active_id = a.active_id AND p.ts > a.created_at
   AND (a.deleted_at IS NULL OR p.ts < a.deleted_at)
   AND (p.price = a.value OR (p.prev < a.value AND p.price > a.value) OR (p.prev > a.value AND p.price < a.value))
  WHERE a.activations > 0
)
SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY fired_at, tick_id) = 1
