-- Five-minute OHLCV bars per asset from distinct, positively priced ticks.
WITH t AS (
  SELECT DISTINCT ON (tick_id) tick_id, active_id, symbol, ts, price, qty
  FROM ticks WHERE price > 0 AND NOT isnan(price)
), sym AS (
  SELECT active_id, arg_min(s, (-n, s)) AS symbol FROM (
    SELECT active_id, upper(trim(symbol)) AS s, count(*) AS n FROM t GROUP BY 1, 2) GROUP BY 1
)
SELECT b.active_id, sym.symbol, 300 AS timeframe, b.ts, b.open, b.high, b.low, b.close, b.volume, b.ticks
FROM (
  SELECT active_id, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS ts,
         arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, tick_id)) AS close, sum(qty) AS volume, count(*) AS ticks
  FROM t GROUP BY 1, 2
) b JOIN sym USING (active_id)
