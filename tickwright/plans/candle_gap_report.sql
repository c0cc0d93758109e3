-- Holes between consecutive bars of a series.
WITH {{candle_history}},
l AS (SELECT symbol, timeframe, ts, lag(ts) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS prev FROM candle_history)
SELECT symbol, timeframe, to_timestamp(epoch(prev) + timeframe) AS gap_start, ts AS gap_end,
       CAST(floor((epoch(ts) - epoch(prev)) / timeframe - 1) AS BIGINT) AS missing_bars
FROM l WHERE epoch(ts) - epoch(prev) > timeframe
