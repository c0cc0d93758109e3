-- Requests sent while their product was unlisted, disabled or outside its schedule for the asset.
WITH o AS (
  SELECT DISTINCT ON (request_id) request_id, instrument_type, active_id, sent_at,
    CAST(floor(epoch_us(sent_at) / 1e6) AS BIGINT) AS t,
    CASE instrument_type WHEN 'turbo-option' THEN 'turbo' WHEN 'binary-option' THEN 'binary'
                         WHEN 'digital-option' THEN 'digital' ELSE instrument_type END AS cat
  FROM option_orders
), s AS (SELECT DISTINCT snapshot_at FROM instrument_catalog),
e AS (SELECT o.*, (SELECT max(snapshot_at) FROM s WHERE s.snapshot_at <= o.sent_at) AS snap FROM o),
j AS (
  SELECT e.*, c.active_id AS listed, c.enabled, c.is_suspended, c.schedule FROM e
  LEFT JOIN instrument_catalog c ON c.catalog = e.cat AND c.snapshot_at = e.snap AND c.active_id = e.active_id
), r AS (
  SELECT request_id, instrument_type, active_id,
    CASE WHEN listed IS NULL THEN 'unlisted'
         WHEN cat IN ('turbo', 'binary') AND NOT coalesce(enabled AND NOT is_suspended, false) THEN 'disabled'
         WHEN cat NOT IN ('turbo', 'binary')
              AND NOT coalesce(len(list_filter(schedule, lambda iv: iv.open < epoch(sent_at) AND epoch(sent_at) < iv.close)) > 0, false) THEN 'outside_schedule'
    END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
