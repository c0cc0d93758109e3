-- Repeated, conflicting, forming and volume-less fetched bars per asset and size.
WITH bars AS (
  SELECT active_id, size, start_epoch, count(*) AS n, count(DISTINCT (open, max, min, close)) AS variants
  FROM feed_candles GROUP BY 1, 2, 3
)
SELECT f.active_id, f.size, count(*) AS rows, b.bars, count(*) - b.bars AS repeated, b.conflicting,
       count(*) FILTER (WHERE f.end_epoch > epoch_us(f.received_at) / 1e6) AS forming,
       count(*) FILTER (WHERE f.volume IS NULL OR isnan(f.volume) OR lower(CAST(f.volume AS VARCHAR)) LIKE '%nan%') AS no_volume,
       count(DISTINCT f.request_id) AS requests
FROM feed_candles f JOIN (SELECT active_id, size, count(*) AS bars, count(*) FILTER (WHERE variants > 1) AS conflicting
                          FROM bars GROUP BY 1, 2) b USING (active_id, size)
GROUP BY f.active_id, f.size, b.bars, b.conflicting
