-- Multi-size candle updates expanded to one row per bar size; close is the message value.
WITH {{valid_messages}},
k AS (SELECT session, seq, j, unnest(json_keys(j, '$.msg.candles')) AS size_key FROM msgs WHERE name = 'candles-generated')
SELECT session, seq, CAST(j->>'$.msg.active_id' AS BIGINT) AS active_id, CAST(size_key AS INTEGER) AS size,
  to_timestamp(CAST(j->>('$.msg.candles."' || size_key || '".from') AS BIGINT)) AS ts,
  make_timestamptz(CAST(CAST(j->>'$.msg.at' AS HUGEINT) // 1000 AS BIGINT)) AS at,
  CAST(j->>('$.msg.candles."' || size_key || '".open') AS DOUBLE) AS open,
  CAST(j->>('$.msg.candles."' || size_key || '".max') AS DOUBLE) AS high,
  CAST(j->>('$.msg.candles."' || size_key || '".min') AS DOUBLE) AS low,
  CAST(j->>'$.msg.value' AS DOUBLE) AS close,
  CAST(j->>('$.msg.candles."' || size_key || '".volume') AS DOUBLE) AS volume,
  CAST(j->>'$.msg.ask' AS DOUBLE) AS ask, CAST(j->>'$.msg.bid' AS DOUBLE) AS bid
FROM k
