-- Ticks outside their asset's digital schedule in the snapshot in effect, or with no digital listing.
WITH t AS (SELECT DISTINCT ON (tick_id) tick_id, active_id, ts FROM ticks),
s AS (SELECT DISTINCT snapshot_at FROM instrument_catalog),
e AS (SELECT t.*, (SELECT max(snapshot_at) FROM s WHERE s.snapshot_at <= t.ts) AS snap FROM t),
j AS (
  SELECT e.tick_id, e.active_id, e.ts, c.active_id AS listed, c.schedule
  FROM e LEFT JOIN instrument_catalog c ON c.catalog = 'digital' AND c.snapshot_at = e.snap AND c.active_id = e.active_id
)
SELECT tick_id, active_id, ts,
  CASE WHEN listed IS NULL THEN 'no_listing' ELSE 'outside_schedule' END AS reason
FROM j
WHERE listed IS NULL OR NOT coalesce(len(list_filter(schedule, lambda iv: iv.open < epoch_us(ts) / 1e6 AND epoch_us(ts) / 1e6 < iv.close)) > 0, false)
