-- Nearest candidate expiry to t + 60d among five minute marks and fifty quarter-hours; first on ties.
WITH o AS (
  SELECT DISTINCT ON (request_id) request_id, CAST(floor(epoch_us(sent_at) / 1e6) AS BIGINT) AS t, duration_min AS d
  FROM option_orders WHERE instrument_type IN ('turbo-option', 'binary-option') AND duration_min IS NOT NULL
), c AS (
  SELECT request_id, t, d, i, CASE WHEN i < 5 THEN (floor((t + 30) / 60) + 1) * 60 + 60 * i
                                   ELSE (floor((t + 300) / 900) + 1) * 900 + 900 * (i - 5) END AS e
  FROM o, range(55) r(i)
)
SELECT request_id, to_timestamp(arg_min(e, (abs(e - (t + 60 * d)), i))) AS expiry,
       CAST(CASE WHEN arg_min(i, (abs(e - (t + 60 * d)), i)) < 5 THEN 3 ELSE 1 END AS INTEGER) AS option_type
FROM c GROUP BY request_id
