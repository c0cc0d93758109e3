-- Maximum and default leverage and overnight fee for every margin request.
WITH o AS (
  SELECT DISTINCT ON (request_id) request_id, active_id, instrument_type AS cat, sent_at
  FROM option_orders WHERE instrument_type IN ('forex', 'cfd', 'crypto')
), s AS (SELECT DISTINCT snapshot_at FROM instrument_catalog),
e AS (SELECT o.*, (SELECT max(snapshot_at) FROM s WHERE s.snapshot_at <= o.sent_at) AS snap FROM o),
d AS (
  SELECT e.*, c.active_id AS direct, c.leverage_tiers AS dt, c.overnight_fee AS df, g.name AS dname FROM e
  LEFT JOIN instrument_catalog c ON c.catalog = e.cat AND c.snapshot_at = e.snap AND c.active_id = e.active_id
  LEFT JOIN instrument_catalog g ON g.catalog = 'digital' AND g.snapshot_at = e.snap AND g.active_id = e.active_id
), f AS (
  SELECT d.request_id, arg_max(c.leverage_tiers, c.active_id) AS ft, arg_max(c.overnight_fee, c.active_id) AS ff,
         max(c.active_id) AS fid
  FROM d JOIN instrument_catalog c ON d.direct IS NULL AND c.catalog = d.cat AND c.snapshot_at = d.snap
   AND contains(c.name, d.dname)
  GROUP BY d.request_id
), t AS (
  SELECT d.request_id, d.active_id, CASE WHEN d.direct IS NOT NULL THEN d.dt ELSE f.ft END AS tiers,
         CASE WHEN d.direct IS NOT NULL THEN d.df ELSE f.ff END AS fee
  FROM d LEFT JOIN f USING (request_id)
)
SELECT request_id, active_id, CAST(list_max(tiers) AS INTEGER) AS max_leverage,
       CAST(coalesce(tiers[-1], 100) AS INTEGER) AS default_leverage, fee AS overnight_fee
FROM t
