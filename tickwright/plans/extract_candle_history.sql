-- Closed, deduplicated fetched bars merged into the parsed stored history; stored rows win.
WITH {{candle_history}}
SELECT * FROM candle_history
