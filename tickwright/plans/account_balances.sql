-- Each trader's accounts from the latest balances message listing them, with the first practice account selected.
WITH {{valid_messages}},
a AS (
  SELECT received_at, session, seq, pos, j FROM (
    SELECT received_at, session, seq, j, unnest(range(CAST(coalesce(json_array_length(j, '$.msg'), 0) AS BIGINT))) AS pos
    FROM msgs WHERE name = 'balances')
), r AS (
  SELECT received_at, session, seq, pos, CAST(j->>('$.msg[' || pos || '].user_id') AS BIGINT) AS user_id,
    CAST(j->>('$.msg[' || pos || '].id') AS BIGINT) AS balance_id, CAST(j->>('$.msg[' || pos || '].type') AS INTEGER) AS type,
    CAST(j->>('$.msg[' || pos || '].amount') AS DOUBLE) AS amount, j->>('$.msg[' || pos || '].currency') AS currency
  FROM a
), newest AS (
  SELECT * FROM r QUALIFY rank() OVER (PARTITION BY user_id ORDER BY received_at DESC, session DESC, seq DESC) = 1
), m AS (
  SELECT *, CASE type WHEN 1 THEN 'real' WHEN 2 THEN 'tournament' WHEN 4 THEN 'practice' END AS mode FROM newest
)
SELECT user_id, balance_id, mode, amount, currency,
  coalesce(pos = min(CASE WHEN mode = 'practice' THEN pos END) OVER (PARTITION BY user_id), false) AS is_selected
FROM m
