-- Latest top-assets list per instrument type, one row per listed asset.
WITH {{valid_messages}},
l AS (
  SELECT j->>'$.msg.instrument_type' AS instrument_type, j FROM msgs WHERE name = 'top-assets-updated'
  QUALIFY row_number() OVER (PARTITION BY j->>'$.msg.instrument_type' ORDER BY received_at DESC, session DESC, seq DESC) = 1
), e AS (
  SELECT instrument_type, j, unnest(range(CAST(coalesce(json_array_length(j, '$.msg.data'), 0) AS BIGINT))) AS pos FROM l
)
SELECT instrument_type, CAST(pos AS INTEGER) AS pos,
  CAST(j->>('$.msg.data[' || pos || '].active_id') AS BIGINT) AS active_id,
  CAST(j->>('$.msg.data[' || pos || '].popularity.value') AS DOUBLE) AS popularity,
  CAST(j->>('$.msg.data[' || pos || '].spot_profit.value') AS DOUBLE) AS spot_profit
FROM e
