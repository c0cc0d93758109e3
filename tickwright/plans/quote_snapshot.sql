-- Latest whole quote message per asset, period and expiry; one row per symbol, its last element winning.
WITH {{valid_messages}},
l AS (
  SELECT CAST(j->>'$.msg.active' AS BIGINT) AS active_id, CAST(j->>'$.msg.expiration.period' AS INTEGER) AS period,
    to_timestamp(CAST(j->>'$.msg.expiration.timestamp' AS BIGINT)) AS expiration, seq, j
  FROM msgs WHERE name = 'instrument-quotes-generated'
  QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.active' AS BIGINT), CAST(j->>'$.msg.expiration.period' AS INTEGER),
                             CAST(j->>'$.msg.expiration.timestamp' AS BIGINT) ORDER BY received_at DESC, session DESC, seq DESC) = 1
), q AS (
  SELECT *, unnest(range(CAST(coalesce(json_array_length(j, '$.msg.quotes'), 0) AS BIGINT))) AS qpos FROM l
), s AS (
  SELECT *, unnest(range(CAST(coalesce(json_array_length(j, '$.msg.quotes[' || qpos || '].symbols'), 0) AS BIGINT))) AS spos FROM q
)
SELECT active_id, period, expiration, j->>('$.msg.quotes[' || qpos || '].symbols[' || spos || ']') AS symbol,
  CAST(j->>('$.msg.quotes[' || qpos || '].price.ask') AS DOUBLE) AS ask,
  CAST(j->>('$.msg.quotes[' || qpos || '].price.bid') AS DOUBLE) AS bid, seq
FROM s
QUALIFY row_number() OVER (PARTITION BY active_id, period, expiration, j->>('$.msg.quotes[' || qpos || '].symbols[' || spos || ']')
                           ORDER BY qpos DESC, spos DESC) = 1
