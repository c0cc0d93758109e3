-- One row per strike of each strike-list reply.
WITH {{valid_messages}},
s AS (
  SELECT session, seq, j, unnest(range(CAST(json_array_length(j, '$.msg.strike') AS BIGINT))) AS pos
  FROM msgs WHERE name = 'strike-list'
), v AS (
  SELECT *, CAST(CAST(j->>('$.msg.strike[' || pos || '].value') AS DECIMAL(38, 6)) AS BIGINT) AS value FROM s
)
SELECT session, seq, CAST(pos AS INTEGER) AS pos, j->>'$.msg.underlying' AS underlying,
       to_timestamp(CAST(j->>'$.msg.expiration' AS BIGINT)) AS expiration, CAST(j->>'$.msg.period' AS INTEGER) AS period,
       value, CAST(value / 1000000 AS DECIMAL(18, 6)) AS strike, printf('%.6f', value / 1000000) AS strike_text,
       j->>('$.msg.strike[' || pos || '].call.id') AS call_id, j->>('$.msg.strike[' || pos || '].put.id') AS put_id
FROM v
