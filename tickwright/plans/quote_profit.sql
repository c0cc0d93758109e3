-- Profit of every quoted symbol from its ask.
WITH {{valid_messages}},
q AS (
  SELECT session, seq, CAST(j->>'$.msg.active' AS BIGINT) AS active_id, CAST(j->>'$.msg.expiration.period' AS INTEGER) AS period,
         to_timestamp(CAST(j->>'$.msg.expiration.timestamp' AS BIGINT)) AS expiration,
         unnest(range(CAST(json_array_length(j, '$.msg.quotes') AS BIGINT))) AS qpos, j
  FROM msgs WHERE name = 'instrument-quotes-generated'
), s AS (
  SELECT *, unnest(range(CAST(json_array_length(j, '$.msg.quotes[' || qpos || '].symbols') AS BIGINT))) AS spos FROM q
)
SELECT session, seq, CAST(qpos AS INTEGER) AS qpos, CAST(spos AS INTEGER) AS spos, active_id, period, expiration,
       j->>('$.msg.quotes[' || qpos || '].symbols[' || spos || ']') AS symbol,
       CAST(j->>('$.msg.quotes[' || qpos || '].price.ask') AS DOUBLE) AS ask,
       CAST(j->>('$.msg.quotes[' || qpos || '].price.bid') AS DOUBLE) AS bid,
       CASE WHEN CAST(j->>('$.msg.quotes[' || qpos || '].price.ask') AS DOUBLE) = 0 THEN NULL
            ELSE (100 - CAST(j->>('$.msg.quotes[' || qpos || '].price.ask') AS DOUBLE)) * 100
                 / CAST(j->>('$.msg.quotes[' || qpos || '].price.ask') AS DOUBLE) END AS profit
FROM s
