-- Price alerts with the asset name (newest snapshot listing the id, catalog preference order) and owner's country code.
WITH names AS (
  SELECT active_id, arg_min(regexp_replace(name, '^[^.]*\.', ''),
    (-epoch_us(snapshot_at), coalesce(list_position(['digital','turbo','binary','forex','cfd','crypto'], catalog), 7))) AS asset_name
  FROM instrument_catalog GROUP BY active_id
)
SELECT a.alert_id, a.user_id, a.active_id, n.asset_name, c.code AS country_code
FROM price_alerts a LEFT JOIN names n USING (active_id)
LEFT JOIN traders t ON t.user_id = a.user_id LEFT JOIN countries c ON c.country_id = t.country_id
