-- Each request with its first reply within five seconds.
WITH {{valid_messages}},
o AS (SELECT DISTINCT ON (request_id) request_id, sent_at FROM option_orders),
r AS (
  SELECT session, seq, received_at, j->>'$.request_id' AS request_id, CAST(j->>'$.msg.id' AS BIGINT) AS rid,
         j->>'$.msg.message' AS rmsg
  FROM msgs WHERE name IN ('option', 'digital-option-placed', 'order-placed-temp')
), f AS (
  SELECT o.request_id, r.rid, r.rmsg, r.received_at, o.sent_at FROM o JOIN r USING (request_id)
  WHERE epoch_us(r.received_at) - epoch_us(o.sent_at) BETWEEN 0 AND 5000000
  QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY r.received_at, r.session, r.seq) = 1
)
SELECT o.request_id,
  CASE WHEN f.rid IS NOT NULL THEN 'accepted' WHEN f.rmsg IS NOT NULL THEN 'rejected' ELSE 'timeout' END AS status,
  CASE WHEN f.rid IS NOT NULL THEN f.rid END AS order_id,
  CASE WHEN f.rid IS NULL AND f.rmsg IS NOT NULL THEN f.rmsg END AS reason,
  CASE WHEN f.rid IS NOT NULL OR f.rmsg IS NOT NULL
       THEN CAST(floor((epoch_us(f.received_at) - epoch_us(o.sent_at)) / 1000) AS BIGINT) END AS latency_ms
FROM o LEFT JOIN f USING (request_id)
