-- Quoted payout before each accepted digital order against the return it settled at on expiry.
WITH {{valid_messages}},
o AS (SELECT DISTINCT ON (request_id) request_id, active_id, sent_at FROM option_orders WHERE instrument_type = 'digital-option'),
r AS (
  SELECT j->>'$.request_id' AS request_id, arg_min(CAST(j->>'$.msg.id' AS BIGINT), (received_at, session, seq)) AS order_id
  FROM msgs WHERE name = 'digital-option-placed' AND j->>'$.request_id' IS NOT NULL GROUP BY 1
), d AS (
  SELECT CAST(j->>'$.msg.raw_event.order_ids[0]' AS BIGINT) AS order_id, j->>'$.msg.status' AS status,
    j->>'$.msg.close_reason' AS close_reason, CAST(j->>'$.msg.close_profit' AS DOUBLE) AS cp, CAST(j->>'$.msg.invest' AS DOUBLE) AS inv
  FROM msgs WHERE name = 'position-changed' AND j->>'$.msg.source' = 'digital-options'
    AND j->>'$.msg.raw_event.order_ids[0]' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.raw_event.order_ids[0]' AS BIGINT)
                             ORDER BY received_at DESC, session DESC, seq DESC) = 1
), p AS (
  SELECT session, seq, received_at, CAST(j->>'$.msg.asset_id' AS BIGINT) AS active_id,
    (SELECT CAST(x->>'$.call.ask' AS DOUBLE) FROM (SELECT unnest(CAST(j->'$.msg.prices' AS JSON[])) AS x) WHERE x->>'$.strike' = 'SPT' LIMIT 1) AS ask
  FROM msgs WHERE name = 'client-price-generated'
), q AS (
  SELECT o.request_id, p.ask FROM o JOIN p ON p.active_id = o.active_id
   AND p.received_at BETWEEN o.sent_at - INTERVAL 300 SECOND AND o.sent_at AND p.ask > 0
  QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY p.received_at DESC, p.session DESC, p.seq DESC) = 1
)
SELECT o.request_id, r.order_id, CAST(coalesce(trunc((100 - q.ask) * 100 / q.ask), 0) AS INTEGER) AS quoted,
  CASE WHEN d.inv <> 0 THEN 100.0 * (d.cp - d.inv) / d.inv END AS realized,
  CASE WHEN d.inv <> 0 THEN 100.0 * (d.cp - d.inv) / d.inv END - CAST(coalesce(trunc((100 - q.ask) * 100 / q.ask), 0) AS INTEGER) AS diff
FROM o JOIN r USING (request_id) JOIN d ON d.order_id = r.order_id AND d.status = 'closed' AND d.close_reason = 'expired'
LEFT JOIN q USING (request_id)
WHERE r.order_id IS NOT NULL
