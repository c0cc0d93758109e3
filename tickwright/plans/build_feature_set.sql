-- The 34-column feature table per (symbol, timeframe) ordered by ts (EMA by a quadratic list fold).
WITH {{candle_history}},
{{features}}
SELECT * FROM features
