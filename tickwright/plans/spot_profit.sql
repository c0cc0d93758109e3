-- Spot profit per asset, period and expiry from the latest quote message of each.
WITH {{valid_messages}},
l AS (
  SELECT CAST(j->>'$.msg.active' AS BIGINT) AS active_id, CAST(j->>'$.msg.expiration.period' AS INTEGER) AS period,
    to_timestamp(CAST(j->>'$.msg.expiration.timestamp' AS BIGINT)) AS expiration, j
  FROM msgs WHERE name = 'instrument-quotes-generated'
  QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.active' AS BIGINT), CAST(j->>'$.msg.expiration.period' AS INTEGER),
                             CAST(j->>'$.msg.expiration.timestamp' AS BIGINT) ORDER BY received_at DESC, session DESC, seq DESC) = 1
), q AS (
  SELECT active_id, period, expiration, j, unnest(range(CAST(coalesce(json_array_length(j, '$.msg.quotes'), 0) AS BIGINT))) AS qpos FROM l
), s AS (
  SELECT *, unnest(range(CAST(coalesce(json_array_length(j, '$.msg.quotes[' || qpos || '].symbols'), 0) AS BIGINT))) AS spos FROM q
), f AS (
  SELECT active_id, period, expiration, CAST(j->>('$.msg.quotes[' || qpos || '].price.ask') AS DOUBLE) AS ask
  FROM s WHERE contains(j->>('$.msg.quotes[' || qpos || '].symbols[' || spos || ']'), 'SPT')
  QUALIFY row_number() OVER (PARTITION BY active_id, period, expiration ORDER BY qpos, spos) = 1
)
SELECT l.active_id, l.period, l.expiration, CASE WHEN f.ask = 0 THEN NULL ELSE (100 - f.ask) * 100 / f.ask END AS profit
FROM l LEFT JOIN f USING (active_id, period, expiration)
