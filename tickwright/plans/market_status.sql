-- Open or closed per listed asset and product at 2026-03-18 12:00 UTC.
WITH snap AS (SELECT max(snapshot_at) AS s FROM instrument_catalog WHERE snapshot_at <= TIMESTAMPTZ '2026-03-18 12:00:00+00')
SELECT catalog, active_id, regexp_replace(name, '^[^.]*\.', '') AS name,
  CASE WHEN catalog IN ('binary', 'turbo') THEN coalesce(enabled AND NOT is_suspended, false)
       ELSE coalesce(len(list_filter(schedule, lambda iv: iv.open < 1773835200 AND 1773835200 < iv.close)) > 0, false) END AS is_open
FROM instrument_catalog, snap WHERE snapshot_at = snap.s
