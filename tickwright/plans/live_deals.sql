-- The three live deal feeds in one shape, with asset names.
WITH {{valid_messages}},
names AS (
  SELECT active_id, arg_min(regexp_replace(name, '^[^.]*\.', ''),
    (-epoch_us(snapshot_at), coalesce(list_position(['digital','turbo','binary','forex','cfd','crypto'], catalog), 7))) AS asset_name
  FROM instrument_catalog GROUP BY active_id
), d AS (
  SELECT session, seq, name AS feed,
    coalesce(CAST(j->>'$.msg.active_id' AS BIGINT), CAST(j->>'$.msg.instrument_active_id' AS BIGINT)) AS active_id,
    coalesce(j->>'$.msg.option_type', j->>'$.msg.instrument_type') AS product,
    coalesce(j->>'$.msg.direction', j->>'$.msg.instrument_dir') AS direction,
    CAST(j->>'$.msg.amount_enrolled' AS DOUBLE) AS amount, CAST(j->>'$.msg.user_id' AS BIGINT) AS user_id,
    CAST(j->>'$.msg.country_id' AS INTEGER) AS country_id,
    make_timestamptz(CAST(j->>'$.msg.created_at' AS BIGINT) * 1000) AS created_at
  FROM msgs WHERE name IN ('live-deal-binary-option-placed', 'live-deal-digital-option', 'live-deal')
)
SELECT session, seq, feed, active_id, n.asset_name, product, direction, amount, user_id, country_id, created_at
FROM d LEFT JOIN names n USING (active_id)
