-- Commission changes stamped with the last clock message earlier on the same connection.
WITH {{valid_messages}},
e AS (
  SELECT session, seq, name, CASE WHEN name = 'timeSync' THEN CAST(j->>'$.msg' AS BIGINT) END AS clock,
         j->>'$.msg.instrument_type' AS instrument_type, CAST(j->>'$.msg.active_id' AS BIGINT) AS active_id,
         CAST(j->>'$.msg.commission.value' AS DOUBLE) AS value
  FROM msgs WHERE name IN ('commission-changed', 'timeSync')
), a AS (
  SELECT *, last_value(clock IGNORE NULLS) OVER (PARTITION BY session ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS srv
  FROM e
)
SELECT instrument_type, active_id, make_timestamptz(srv * 1000) AS server_ts, CAST(trunc(arg_max(value, (seq, session))) AS INTEGER) AS commission
FROM a WHERE name = 'commission-changed' GROUP BY instrument_type, active_id, srv
