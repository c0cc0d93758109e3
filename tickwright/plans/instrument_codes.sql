-- Both instrument id forms per digital request, and what the recorded id says.
WITH o AS (
  SELECT DISTINCT ON (request_id) request_id, active_id, sent_at, duration_min AS d, direction, instrument_id,
    CAST(floor(epoch_us(sent_at) / 1e6) AS BIGINT) AS t
  FROM option_orders WHERE instrument_type = 'digital-option'
), s AS (SELECT DISTINCT snapshot_at FROM instrument_catalog),
e AS (SELECT o.*, (SELECT max(snapshot_at) FROM s WHERE s.snapshot_at <= o.sent_at) AS snap FROM o),
n AS (
  SELECT e.*, c.name FROM e LEFT JOIN instrument_catalog c
    ON c.catalog = 'digital' AND c.snapshot_at = e.snap AND c.active_id = e.active_id
), x AS (
  SELECT n.*, CASE lower(trim(direction)) WHEN 'call' THEN 'C' WHEN 'put' THEN 'P' END AS side,
    to_timestamp(CASE WHEN d = 1 THEN (
        SELECT arg_min(c, (abs(c - (t + 60)), i)) FROM (
          SELECT i, CASE WHEN i < 5 THEN (floor((t + 30) / 60) + 1) * 60 + 60 * i
                         ELSE (floor((t + 300) / 900) + 1) * 900 + 900 * (i - 5) END AS c FROM range(55) r(i)))
      ELSE 60 * (SELECT min(mm) FROM range(CAST(floor((t + 90) / 60) AS BIGINT), CAST(floor((t + 90) / 60) AS BIGINT) + 61) r(mm)
                 WHERE (mm % 60) % d = 0) END) AS ex
  FROM n
)
SELECT request_id,
  'do' || name || strftime(ex, '%Y%m%d%H%M') || 'PT' || d || 'M' || side || 'SPT' AS code_old,
  'do' || active_id || 'A' || strftime(ex, '%Y%m%d') || 'D' || strftime(ex, '%H%M') || '00T' || d || 'M' || side || 'SPT' AS code_new,
  CASE coalesce(regexp_extract(instrument_id, '^do(\d+)A(\d{8})D(\d{4})00T(\d+)M([CP])SPT$', 5),
                regexp_extract(instrument_id, '^do(.+)(\d{12})PT(\d+)M([CP])SPT$', 4))
       WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END AS rec_side,
  CAST(CASE WHEN regexp_matches(instrument_id, '^do(\d+)A(\d{8})D(\d{4})00T(\d+)M([CP])SPT$')
            THEN regexp_extract(instrument_id, '^do(\d+)A(\d{8})D(\d{4})00T(\d+)M([CP])SPT$', 4)
            WHEN regexp_matches(instrument_id, '^do(.+)(\d{12})PT(\d+)M([CP])SPT$')
            THEN regexp_extract(instrument_id, '^do(.+)(\d{12})PT(\d+)M([CP])SPT$', 3) END AS INTEGER) AS rec_duration,
  instrument_id = 'do' || active_id || 'A' || strftime(ex, '%Y%m%d') || 'D' || strftime(ex, '%H%M') || '00T' || d || 'M' || side || 'SPT' AS matches
FROM x
