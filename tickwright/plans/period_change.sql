-- Price change per asset over day, 30 days, 365 days and year to date as of 2026-03-29 12:00 UTC.
WITH t AS (
  SELECT active_id, ts, tick_id, price FROM ticks
  WHERE price > 0 AND NOT isnan(price) AND ts <= TIMESTAMPTZ '2026-03-29 12:00:00+00'
), g AS (
  SELECT active_id, arg_max(price, (ts, tick_id)) AS last_price,
    arg_max(price, (ts, tick_id)) FILTER (WHERE ts <= TIMESTAMPTZ '2026-03-28 12:00:00+00') AS r_day,
    arg_max(price, (ts, tick_id)) FILTER (WHERE ts <= TIMESTAMPTZ '2026-02-27 12:00:00+00') AS r_month,
    arg_max(price, (ts, tick_id)) FILTER (WHERE ts <= TIMESTAMPTZ '2025-03-29 12:00:00+00') AS r_year,
    arg_max(price, (ts, tick_id)) FILTER (WHERE ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS r_ytd
  FROM t GROUP BY active_id
)
SELECT active_id, last_price, last_price / r_day - 1 AS chg_day, last_price / r_month - 1 AS chg_month,
       last_price / r_year - 1 AS chg_year, last_price / r_ytd - 1 AS chg_ytd
FROM g
