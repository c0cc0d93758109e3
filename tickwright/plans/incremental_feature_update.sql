-- After the update the feature rows equal a full rebuild over all bars.
WITH {{candle_history}},
{{features}}
SELECT symbol, timeframe, ts, close, sma_200, ema_200, rsi_14, volatility, next_close FROM features
