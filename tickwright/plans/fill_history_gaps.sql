-- The candle history and, within its gaps, bars of ticks in trading hours.
WITH {{candle_history}},
l AS (SELECT symbol, timeframe, ts, lag(ts) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS prev FROM candle_history),
gaps AS (SELECT symbol, timeframe, epoch(prev) + timeframe AS gap_start, epoch(ts) AS gap_end FROM l WHERE epoch(ts) - epoch(prev) > timeframe),
t AS (SELECT DISTINCT ON (tick_id) tick_id, active_id, ts, price, qty FROM ticks WHERE price > 0 AND NOT isnan(price)),
snaps AS (SELECT DISTINCT snapshot_at FROM instrument_catalog),
e AS (SELECT t.*, (SELECT max(snapshot_at) FROM snaps WHERE snapshot_at <= t.ts) AS snap FROM t),
open_ticks AS (
  SELECT upper(trim(n.asset_name)) AS symbol, e.tick_id, e.ts, e.price, e.qty
  FROM e JOIN names n USING (active_id)
  LEFT JOIN instrument_catalog c ON c.catalog = 'digital' AND c.snapshot_at = e.snap AND c.active_id = e.active_id
  WHERE c.active_id IS NULL
     OR coalesce(len(list_filter(c.schedule, lambda iv: iv.open < epoch_us(e.ts) / 1e6 AND epoch_us(e.ts) / 1e6 < iv.close)) > 0, false)
),
bars AS (
  SELECT o.symbol, s.timeframe, floor(epoch_us(o.ts) / 1e6 / s.timeframe) * s.timeframe AS start,
         arg_min(price, (o.ts, tick_id)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (o.ts, tick_id)) AS close,
         CAST(sum(qty) AS DOUBLE) AS volume
  FROM open_ticks o JOIN (SELECT DISTINCT symbol, timeframe FROM candle_history WHERE timeframe >= 1) s USING (symbol)
  GROUP BY 1, 2, 3
)
SELECT symbol, timeframe, ts, open, high, low, close, volume, 'history' AS source FROM candle_history
UNION ALL
SELECT b.symbol, b.timeframe, to_timestamp(b.start), b.open, b.high, b.low, b.close, b.volume, 'ticks'
FROM bars b JOIN gaps g ON g.symbol = b.symbol AND g.timeframe = b.timeframe AND b.start >= g.gap_start AND b.start + b.timeframe <= g.gap_end
