-- Daily funnel per product: requests, accepted, rejected, timeouts and settled.
WITH {{valid_messages}},
o AS (SELECT DISTINCT ON (request_id) request_id, sent_at, instrument_type FROM option_orders),
r AS (
  SELECT session, seq, received_at, j->>'$.request_id' AS request_id, CAST(j->>'$.msg.id' AS BIGINT) AS rid,
         j->>'$.msg.message' AS rmsg
  FROM msgs WHERE name IN ('option', 'digital-option-placed', 'order-placed-temp')
), f AS (
  SELECT o.request_id, r.rid, r.rmsg FROM o JOIN r USING (request_id)
  WHERE epoch_us(r.received_at) - epoch_us(o.sent_at) BETWEEN 0 AND 5000000
  QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY r.received_at, r.session, r.seq) = 1
), a AS (
  SELECT o.*, CASE WHEN f.rid IS NOT NULL THEN 'accepted' WHEN f.rmsg IS NOT NULL THEN 'rejected' ELSE 'timeout' END AS status,
         f.rid AS order_id,
         CASE WHEN o.instrument_type IN ('turbo-option', 'binary-option') THEN 'option'
              WHEN o.instrument_type = 'digital-option' THEN 'digital' ELSE 'margin' END AS fam
  FROM o LEFT JOIN f USING (request_id)
), settled AS (
  SELECT DISTINCT CAST(j->>'$.msg.id' AS BIGINT) AS order_id, 'option' AS fam FROM msgs
  WHERE name = 'socket-option-closed' AND j->>'$.msg.id' IS NOT NULL
  UNION
  SELECT order_id, 'digital' FROM (
    SELECT CAST(j->>'$.msg.raw_event.order_ids[0]' AS BIGINT) AS order_id, j->>'$.msg.status' AS status,
           j->>'$.msg.close_reason' AS close_reason
    FROM msgs WHERE name = 'position-changed' AND j->>'$.msg.source' = 'digital-options'
      AND j->>'$.msg.raw_event.order_ids[0]' IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.raw_event.order_ids[0]' AS BIGINT)
                               ORDER BY received_at DESC, session DESC, seq DESC) = 1)
  WHERE status = 'closed' AND close_reason IN ('default', 'expired')
  UNION
  SELECT DISTINCT CAST(j->>'$.msg.raw_event.order_ids[0]' AS BIGINT), 'margin' FROM msgs
  WHERE name = 'position-changed' AND j->>'$.msg.status' = 'closed' AND j->>'$.msg.raw_event.order_ids[0]' IS NOT NULL
)
SELECT CAST(a.sent_at AS DATE) AS day, a.instrument_type, count(*) AS requests,
  count(*) FILTER (WHERE status = 'accepted') AS accepted, count(*) FILTER (WHERE status = 'rejected') AS rejected,
  count(*) FILTER (WHERE status = 'timeout') AS timeouts,
  count(*) FILTER (WHERE status = 'accepted' AND s.order_id IS NOT NULL) AS settled
FROM a LEFT JOIN settled s ON s.order_id = a.order_id AND s.fam = a.fam
GROUP BY 1, 2
