-- Payout of the latest spot quote for the asset within the 300 s before each digital request, else 0.
WITH {{valid_messages}},
o AS (SELECT DISTINCT ON (request_id) request_id, active_id, sent_at FROM option_orders WHERE instrument_type = 'digital-option'),
p AS (
  SELECT session, seq, received_at, CAST(j->>'$.msg.asset_id' AS BIGINT) AS active_id,
    (SELECT CAST(x->>'$.call.ask' AS DOUBLE) FROM (SELECT unnest(CAST(j->'$.msg.prices' AS JSON[])) AS x) WHERE x->>'$.strike' = 'SPT' LIMIT 1) AS ask
  FROM msgs WHERE name = 'client-price-generated'
), m AS (
  SELECT o.request_id, o.active_id, p.ask FROM o JOIN p ON p.active_id = o.active_id
   AND p.received_at BETWEEN o.sent_at - INTERVAL 300 SECOND AND o.sent_at AND p.ask > 0
  QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY p.received_at DESC, p.session DESC, p.seq DESC) = 1
)
SELECT o.request_id, o.active_id, CAST(coalesce(trunc((100 - m.ask) * 100 / m.ask), 0) AS INTEGER) AS payout
FROM o LEFT JOIN m USING (request_id)
