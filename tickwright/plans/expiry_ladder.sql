-- Sixteen selectable expiries per turbo/binary request with seconds remaining.
WITH o AS (
  SELECT DISTINCT ON (request_id) request_id, CAST(floor(epoch_us(sent_at) / 1e6) AS BIGINT) AS t
  FROM option_orders WHERE instrument_type IN ('turbo-option', 'binary-option')
), c AS (
  SELECT request_id, t, i, CASE WHEN i < 5 THEN (floor((t + 30) / 60) + 1) * 60 + 60 * i
                                ELSE (floor((t + 300) / 900) + 1) * 900 + 900 * (i - 5) END AS e
  FROM o, range(16) r(i)
)
SELECT request_id, CAST(CASE WHEN i < 5 THEN i + 1 ELSE (i - 4) * 15 END AS INTEGER) AS label,
       to_timestamp(e) AS expiry, CAST(e - t AS BIGINT) AS seconds_left
FROM c
