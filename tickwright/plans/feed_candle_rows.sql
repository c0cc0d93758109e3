-- History replies flattened to one row per bar.
WITH {{valid_messages}},
c AS (
  SELECT session, seq, j->>'$.request_id' AS request_id, j,
         unnest(range(CAST(coalesce(json_array_length(j, '$.msg.candles'), 0) AS BIGINT))) AS pos
  FROM msgs WHERE name = 'candles'
)
SELECT session, seq, CAST(pos AS INTEGER) AS pos, request_id,
  CAST(j->>('$.msg.candles[' || pos || '].id') AS BIGINT) AS bar_id,
  to_timestamp(CAST(j->>('$.msg.candles[' || pos || '].from') AS BIGINT)) AS ts,
  CAST(j->>('$.msg.candles[' || pos || '].to') AS BIGINT) AS end_epoch,
  CAST(j->>('$.msg.candles[' || pos || '].open') AS DOUBLE) AS open,
  CAST(j->>('$.msg.candles[' || pos || '].max') AS DOUBLE) AS high,
  CAST(j->>('$.msg.candles[' || pos || '].min') AS DOUBLE) AS low,
  CAST(j->>('$.msg.candles[' || pos || '].close') AS DOUBLE) AS close,
  CAST(j->>('$.msg.candles[' || pos || '].volume') AS DOUBLE) AS volume
FROM c
