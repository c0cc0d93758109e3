-- Digital expiries by the order rule and by the strike-list rule.
WITH o AS (
  SELECT DISTINCT ON (request_id) request_id, CAST(floor(epoch_us(sent_at) / 1e6) AS BIGINT) AS t, duration_min AS d
  FROM option_orders WHERE instrument_type = 'digital-option' AND duration_min IS NOT NULL
), m AS (
  SELECT request_id, t, d,
    (SELECT min(mm) FROM range(CAST(floor((t + 90) / 60) AS BIGINT), CAST(floor((t + 90) / 60) AS BIGINT) + 61) r(mm)
     WHERE (mm % 60) % d = 0) AS m_ord,
    (floor(t / (60 * d)) + 1) * 60 * d AS e_strike
  FROM o
), turbo AS (
  SELECT request_id, arg_min(e, (abs(e - (t + 60 * d)), i)) AS e1 FROM (
    SELECT request_id, t, d, i, CASE WHEN i < 5 THEN (floor((t + 30) / 60) + 1) * 60 + 60 * i
                                     ELSE (floor((t + 300) / 900) + 1) * 900 + 900 * (i - 5) END AS e
    FROM o, range(55) r(i)) GROUP BY request_id
)
SELECT m.request_id, to_timestamp(CASE WHEN d = 1 THEN e1 ELSE m_ord * 60 END) AS order_expiry,
       to_timestamp(CASE WHEN e_strike - t < 10 THEN e_strike + 60 * d ELSE e_strike END) AS strike_expiry
FROM m JOIN turbo USING (request_id)
