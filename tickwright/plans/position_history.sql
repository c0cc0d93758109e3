-- Closed positions per trader closed in [2026-03-09, 2026-03-16), newest first, first page of 30.
WITH {{valid_messages}},
s AS (
  SELECT CAST(j->>'$.msg.id' AS BIGINT) AS position_id, CAST(j->>'$.msg.user_id' AS BIGINT) AS user_id,
    j->>'$.msg.instrument_type' AS instrument_type, j->>'$.msg.status' AS status, j->>'$.msg.close_reason' AS close_reason,
    received_at
  FROM msgs WHERE name = 'position-changed' AND j->>'$.msg.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.id' AS BIGINT) ORDER BY received_at DESC, session DESC, seq DESC) = 1
), c AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, position_id DESC) AS rk FROM s
  WHERE status = 'closed' AND received_at >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND received_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
)
SELECT user_id, position_id, CAST(rk AS INTEGER) AS rank, instrument_type, close_reason, received_at AS closed_at
FROM c WHERE rk <= 30
