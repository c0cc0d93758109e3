-- Digital orders settled from their latest position event, by both profit rules.
WITH {{valid_messages}},
p AS (
  SELECT CAST(j->>'$.msg.raw_event.order_ids[0]' AS BIGINT) AS order_id, CAST(j->>'$.msg.user_id' AS BIGINT) AS user_id,
         j->>'$.msg.status' AS status, j->>'$.msg.close_reason' AS close_reason,
         CAST(j->>'$.msg.pnl_realized' AS DOUBLE) AS pnl, CAST(j->>'$.msg.raw_event.buy_amount' AS DOUBLE) AS buy,
         CAST(j->>'$.msg.close_profit' AS DOUBLE) AS cp, CAST(j->>'$.msg.invest' AS DOUBLE) AS inv
  FROM msgs WHERE name = 'position-changed' AND j->>'$.msg.source' = 'digital-options'
    AND j->>'$.msg.raw_event.order_ids[0]' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.raw_event.order_ids[0]' AS BIGINT)
                             ORDER BY received_at DESC, session DESC, seq DESC) = 1
)
SELECT order_id, user_id, close_reason,
       coalesce(status = 'closed' AND close_reason IN ('default', 'expired'), false) AS settled,
       CASE WHEN status = 'closed' AND close_reason = 'default' THEN pnl
            WHEN status = 'closed' AND close_reason = 'expired' THEN pnl - buy END AS profit_v1,
       CASE WHEN status = 'closed' AND close_reason = 'default' THEN pnl
            WHEN status = 'closed' AND close_reason = 'expired' THEN cp - inv END AS profit_v2
FROM p
