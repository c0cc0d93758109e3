-- Latest message per order id and event name.
WITH {{valid_messages}},
e AS (
  SELECT session, seq, received_at, name, j->>'$.msg.status' AS status,
    CASE WHEN name = 'position-changed' THEN
           CASE WHEN j->>'$.msg.source' = 'binary-options' THEN CAST(j->>'$.msg.external_id' AS BIGINT)
                ELSE CAST(j->>'$.msg.raw_event.order_ids[0]' AS BIGINT) END
         WHEN name IN ('socket-option-closed', 'option-opened', 'option-closed') THEN
           coalesce(CAST(j->>'$.msg.option_id' AS BIGINT), CAST(j->>'$.msg.id' AS BIGINT)) END AS order_id
  FROM msgs WHERE name IN ('position-changed', 'socket-option-closed', 'option-opened', 'option-closed')
)
SELECT order_id, name, status, session, seq, received_at FROM e WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, name ORDER BY received_at DESC, session DESC, seq DESC) = 1
