WITH ent AS (SELECT *, CASE WHEN is_focus THEN 'Focus' WHEN is_benchmark THEN 'Benchmark' ELSE 'Other' END AS entity_group FROM entity_metadata)
SELECT 'classify_entities' AS relation, 'entity_group' AS column_name, entity_group AS value, count(*) AS n
FROM ent WHERE entity_group NOT IN ('Focus', 'Benchmark', 'Other') GROUP BY entity_group
UNION ALL
SELECT 'stage_indicators', 'category', category, count(*) FROM indicator_metadata
WHERE category IS NOT NULL AND category NOT IN ('digital', 'infrastructure', 'economy', 'governance', 'demographics')
GROUP BY category
