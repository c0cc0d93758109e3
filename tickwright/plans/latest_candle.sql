-- Latest single-size candle update per asset listed in any catalog snapshot.
WITH {{valid_messages}}
SELECT CAST(j->>'$.msg.active_id' AS BIGINT) AS active_id, CAST(j->>'$.msg.size' AS INTEGER) AS size,
       to_timestamp(CAST(j->>'$.msg.from' AS BIGINT)) AS ts, CAST(j->>'$.msg.close' AS DOUBLE) AS close, session, seq
FROM msgs WHERE name = 'candle-generated'
  AND CAST(j->>'$.msg.active_id' AS BIGINT) IN (SELECT active_id FROM instrument_catalog)
QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.active_id' AS BIGINT) ORDER BY received_at DESC, session DESC, seq DESC) = 1
