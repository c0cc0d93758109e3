-- Green, red and uncoloured bar counts per series.
WITH {{candle_history}}
SELECT symbol, timeframe, CASE WHEN open < close THEN 'green' WHEN open > close THEN 'red' END AS colour, count(*) AS bars
FROM candle_history GROUP BY ALL
