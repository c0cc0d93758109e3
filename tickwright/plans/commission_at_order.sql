-- Commission in force at each turbo/binary request: the latest stream change at or before it, else the catalog.
WITH {{valid_messages}},
e AS (
  SELECT session, seq, name, CASE WHEN name = 'timeSync' THEN CAST(j->>'$.msg' AS BIGINT) END AS clock,
         j->>'$.msg.instrument_type' AS instrument_type, CAST(j->>'$.msg.active_id' AS BIGINT) AS active_id,
         CAST(j->>'$.msg.commission.value' AS DOUBLE) AS value
  FROM msgs WHERE name IN ('commission-changed', 'timeSync')
), a AS (
  SELECT *, last_value(clock IGNORE NULLS) OVER (PARTITION BY session ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS srv
  FROM e
), h AS (
  SELECT instrument_type, active_id, make_timestamptz(srv * 1000) AS server_ts,
         CAST(trunc(arg_max(value, (seq, session))) AS INTEGER) AS commission
  FROM a WHERE name = 'commission-changed' AND srv IS NOT NULL GROUP BY instrument_type, active_id, srv
), o AS (
  SELECT DISTINCT ON (request_id) request_id, instrument_type, active_id, sent_at,
    CASE instrument_type WHEN 'turbo-option' THEN 'turbo' ELSE 'binary' END AS cat
  FROM option_orders WHERE instrument_type IN ('turbo-option', 'binary-option')
), s AS (SELECT DISTINCT snapshot_at FROM instrument_catalog),
x AS (
  SELECT o.*, (SELECT arg_max(h.commission, h.server_ts) FROM h WHERE h.instrument_type = o.instrument_type
               AND h.active_id = o.active_id AND h.server_ts <= o.sent_at) AS hc,
         (SELECT max(snapshot_at) FROM s WHERE s.snapshot_at <= o.sent_at) AS snap
  FROM o
), y AS (
  SELECT x.*, c.active_id AS listed, c.commission AS cc FROM x
  LEFT JOIN instrument_catalog c ON c.catalog = x.cat AND c.snapshot_at = x.snap AND c.active_id = x.active_id
)
SELECT request_id, CASE WHEN hc IS NOT NULL THEN hc WHEN listed IS NOT NULL THEN cc END AS commission,
       CASE WHEN hc IS NOT NULL THEN 'stream' WHEN listed IS NOT NULL THEN 'catalog' END AS source
FROM y
