-- Latest strike per call id joined to the latest quote of its call and put symbols.
WITH {{valid_messages}},
k AS (
  SELECT received_at, session, seq, j, unnest(range(CAST(coalesce(json_array_length(j, '$.msg.strike'), 0) AS BIGINT))) AS pos
  FROM msgs WHERE name = 'strike-list'
), st AS (
  SELECT j->>('$.msg.strike[' || pos || '].call.id') AS call_id, j->>('$.msg.strike[' || pos || '].put.id') AS put_id,
    j->>'$.msg.underlying' AS underlying, to_timestamp(CAST(j->>'$.msg.expiration' AS BIGINT)) AS expiration,
    CAST(CAST(j->>('$.msg.strike[' || pos || '].value') AS DECIMAL(38, 6)) AS BIGINT) AS value
  FROM k
  QUALIFY row_number() OVER (PARTITION BY j->>('$.msg.strike[' || pos || '].call.id')
                             ORDER BY received_at DESC, session DESC, seq DESC, pos DESC) = 1
), q AS (
  SELECT received_at, session, seq, j, unnest(range(CAST(coalesce(json_array_length(j, '$.msg.quotes'), 0) AS BIGINT))) AS qpos
  FROM msgs WHERE name = 'instrument-quotes-generated'
), qs AS (
  SELECT *, unnest(range(CAST(coalesce(json_array_length(j, '$.msg.quotes[' || qpos || '].symbols'), 0) AS BIGINT))) AS spos FROM q
), lq AS (
  SELECT j->>('$.msg.quotes[' || qpos || '].symbols[' || spos || ']') AS symbol,
    CAST(j->>('$.msg.quotes[' || qpos || '].price.ask') AS DOUBLE) AS ask
  FROM qs
  QUALIFY row_number() OVER (PARTITION BY j->>('$.msg.quotes[' || qpos || '].symbols[' || spos || ']')
                             ORDER BY received_at DESC, session DESC, seq DESC, qpos DESC, spos DESC) = 1
)
SELECT st.call_id, st.put_id, st.underlying, st.expiration, st.value,
  CASE WHEN c.ask = 0 THEN NULL ELSE (100 - c.ask) * 100 / c.ask END AS call_profit,
  CASE WHEN p.ask = 0 THEN NULL ELSE (100 - p.ask) * 100 / p.ask END AS put_profit
FROM st JOIN lq c ON c.symbol = st.call_id JOIN lq p ON p.symbol = st.put_id
