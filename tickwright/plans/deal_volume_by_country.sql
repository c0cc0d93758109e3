-- Daily deal count, amount and distinct traders per country and product.
WITH {{valid_messages}},
d AS (
  SELECT CAST(j->>'$.msg.country_id' AS INTEGER) AS country_id,
         coalesce(j->>'$.msg.option_type', j->>'$.msg.instrument_type') AS product,
         CAST(make_timestamptz(CAST(j->>'$.msg.created_at' AS BIGINT) * 1000) AS DATE) AS day,
         CAST(j->>'$.msg.amount_enrolled' AS DOUBLE) AS amount, CAST(j->>'$.msg.user_id' AS BIGINT) AS user_id
  FROM msgs WHERE name IN ('live-deal-binary-option-placed', 'live-deal-digital-option', 'live-deal')
)
SELECT d.country_id, c.code, d.product, d.day, count(*) AS deals, sum(amount) AS amount, count(DISTINCT user_id) AS traders
FROM d LEFT JOIN countries c USING (country_id) GROUP BY d.country_id, c.code, d.product, d.day
