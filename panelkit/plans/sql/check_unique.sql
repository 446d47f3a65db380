WITH ent AS (SELECT *, CASE WHEN is_focus THEN 'Focus' WHEN is_benchmark THEN 'Benchmark' ELSE 'Other' END AS entity_group FROM entity_metadata)
SELECT 'classify_entities' AS relation, 'entity_code' AS column_name, entity_code AS value, count(*) AS n FROM ent WHERE entity_code IS NOT NULL GROUP BY entity_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_entities' AS relation, 'entity_code' AS column_name, entity_code AS value, count(*) AS n FROM ent WHERE entity_code IS NOT NULL GROUP BY entity_code HAVING count(*) > 1
UNION ALL
SELECT 'stage_indicators' AS relation, 'indicator_code' AS column_name, indicator_code AS value, count(*) AS n FROM indicator_metadata WHERE indicator_code IS NOT NULL GROUP BY indicator_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_indicators' AS relation, 'indicator_code' AS column_name, indicator_code AS value, count(*) AS n FROM indicator_metadata WHERE indicator_code IS NOT NULL GROUP BY indicator_code HAVING count(*) > 1
