-- Pages of at most 1,000 five-minute bars backfilling 30 days before 2026-03-30 for each digital asset.
WITH a AS (
  SELECT DISTINCT active_id FROM instrument_catalog
  WHERE catalog = 'digital' AND snapshot_at = (SELECT max(snapshot_at) FROM instrument_catalog)
), p AS (SELECT active_id, k FROM a, range(9) r(k) WHERE 1000 * k < 8640)
SELECT active_id, CAST(k AS INTEGER) AS page,
  to_timestamp(1774828800 - (least(1000 * (k + 1), 8640) - 1) * 300) AS first_start,
  to_timestamp(1774828800 - 1000 * k * 300) AS last_start,
  CAST(least(1000 * (k + 1), 8640) - 1000 * k AS INTEGER) AS bars
FROM p
