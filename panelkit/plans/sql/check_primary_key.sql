SELECT 'null_key' AS kind, entity_code, indicator_code, year, CAST(1 AS BIGINT) AS n FROM landing_observations
WHERE entity_code IS NULL OR indicator_code IS NULL OR year IS NULL
UNION ALL
SELECT 'null_loaded_at', entity_code, indicator_code, year, 1 FROM landing_observations WHERE loaded_at IS NULL
UNION ALL
SELECT 'duplicate_key', entity_code, indicator_code, year, count(*) FROM landing_observations
WHERE entity_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
GROUP BY entity_code, indicator_code, year HAVING count(*) > 1
