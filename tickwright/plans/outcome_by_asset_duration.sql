-- Win rate and average profit of accepted turbo and binary options per asset, product and duration.
WITH {{valid_messages}},
o AS (SELECT DISTINCT ON (request_id) request_id, active_id, instrument_type, duration_min FROM option_orders
      WHERE instrument_type IN ('turbo-option', 'binary-option')),
r AS (
  SELECT j->>'$.request_id' AS request_id,
         arg_min(CAST(j->>'$.msg.id' AS BIGINT), (received_at, session, seq)) AS order_id
  FROM msgs WHERE name = 'option' AND j->>'$.request_id' IS NOT NULL GROUP BY 1
), s AS (
  SELECT CAST(j->>'$.msg.id' AS BIGINT) AS option_id, j->>'$.msg.win' AS win,
         CAST(j->>'$.msg.sum' AS DOUBLE) AS stake, CAST(j->>'$.msg.win_amount' AS DOUBLE) AS wa
  FROM msgs WHERE name = 'socket-option-closed' AND j->>'$.msg.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.id' AS BIGINT) ORDER BY received_at DESC, session DESC, seq DESC) = 1
), x AS (
  SELECT o.active_id, o.instrument_type, o.duration_min, s.win,
    CASE WHEN s.win = 'equal' THEN 0.0 WHEN s.win = 'loose' THEN -s.stake ELSE s.wa - s.stake END AS profit
  FROM o JOIN r USING (request_id) JOIN s ON s.option_id = r.order_id
)
SELECT active_id, instrument_type, duration_min, count(*) AS trades, count(*) FILTER (WHERE win = 'win') AS wins,
  count(*) FILTER (WHERE win = 'equal') AS equals, count(*) FILTER (WHERE win = 'win') / count(*) AS win_rate,
  avg(profit) AS avg_profit
FROM x GROUP BY 1, 2, 3
