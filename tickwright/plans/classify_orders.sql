-- Margin requests classified by side, order kind and margin mode.
SELECT DISTINCT ON (request_id) request_id,
  CASE lower(trim(direction)) WHEN 'call' THEN 'buy' WHEN 'put' THEN 'sell' END AS side,
  CASE WHEN entry_price IS NULL THEN 'market' ELSE 'limit' END AS order_kind,
  stop_loss IS NULL AS auto_margin
FROM option_orders WHERE instrument_type IN ('forex', 'cfd', 'crypto')
