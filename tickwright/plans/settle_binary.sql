-- Profit of each binary/turbo option from its latest closing message.
WITH {{valid_messages}},
c AS (
  SELECT CAST(j->>'$.msg.id' AS BIGINT) AS option_id, CAST(j->>'$.msg.active_id' AS BIGINT) AS active_id,
         j->>'$.msg.win' AS win, CAST(j->>'$.msg.sum' AS DOUBLE) AS stake, CAST(j->>'$.msg.win_amount' AS DOUBLE) AS wa
  FROM msgs WHERE name = 'socket-option-closed' AND j->>'$.msg.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.id' AS BIGINT) ORDER BY received_at DESC, session DESC, seq DESC) = 1
)
SELECT option_id, active_id, win, stake,
       CASE WHEN win = 'equal' THEN 0.0 WHEN win = 'loose' THEN -stake ELSE wa - stake END AS profit
FROM c
