-- Bar count, oldest and newest bar, and gap-free bar count per series.
WITH {{candle_history}}
SELECT symbol, timeframe, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor((epoch(max(ts)) - epoch(min(ts))) / timeframe + 1) AS BIGINT) AS span_bars
FROM candle_history GROUP BY symbol, timeframe
