-- Current traders' mood per asset and instrument.
WITH {{valid_messages}}
SELECT CAST(j->>'$.msg.asset_id' AS BIGINT) AS asset_id, j->>'$.msg.instrument' AS instrument,
       CAST(j->>'$.msg.value' AS DOUBLE) AS value, received_at
FROM msgs WHERE name = 'traders-mood-changed'
QUALIFY row_number() OVER (PARTITION BY CAST(j->>'$.msg.asset_id' AS BIGINT), j->>'$.msg.instrument'
                           ORDER BY received_at DESC, session DESC, seq DESC) = 1
