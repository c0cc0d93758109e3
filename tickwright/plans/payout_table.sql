-- Turbo and binary payout per asset name in the newest snapshot.
WITH r AS (
  SELECT regexp_replace(name, '^[^.]*\.', '') AS name, catalog, (100.0 - commission) / 100.0 AS payout
  FROM instrument_catalog
  WHERE catalog IN ('turbo', 'binary') AND snapshot_at = (SELECT max(snapshot_at) FROM instrument_catalog)
)
SELECT name, max(payout) FILTER (WHERE catalog = 'turbo') AS turbo_payout,
       max(payout) FILTER (WHERE catalog = 'binary') AS binary_payout
FROM r GROUP BY name
