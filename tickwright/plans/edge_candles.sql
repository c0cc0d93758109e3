-- First, second and latest bar of every series.
WITH {{candle_history}},
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS rn,
             count(*) OVER (PARTITION BY symbol, timeframe) AS cnt FROM candle_history)
SELECT symbol, timeframe, 'first' AS edge, ts, open, high, low, close, volume FROM r WHERE rn = 1
UNION ALL SELECT symbol, timeframe, 'second', ts, open, high, low, close, volume FROM r WHERE rn = 2
UNION ALL SELECT symbol, timeframe, 'last', ts, open, high, low, close, volume FROM r WHERE rn = cnt
