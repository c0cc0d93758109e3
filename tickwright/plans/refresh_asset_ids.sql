-- Final name -> id map after upserting catalogs snapshot by snapshot (binary, turbo, crypto, forex, cfd).
WITH c AS (
  SELECT CASE WHEN catalog IN ('binary', 'turbo') THEN split_part(name, '.', 2) ELSE name END AS k,
         active_id, snapshot_at, catalog, list_position(['binary','turbo','crypto','forex','cfd'], catalog) AS p
  FROM instrument_catalog WHERE catalog IN ('binary','turbo','crypto','forex','cfd')
)
SELECT k AS name, arg_max(active_id, (snapshot_at, p, active_id)) AS active_id,
       arg_max(snapshot_at, (snapshot_at, p, active_id)) AS snapshot_at, arg_max(catalog, (snapshot_at, p, active_id)) AS catalog
FROM c WHERE k IS NOT NULL AND k <> '' GROUP BY k
