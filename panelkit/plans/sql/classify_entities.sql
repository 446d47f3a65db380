WITH ent AS (SELECT *, CASE WHEN is_focus THEN 'Focus' WHEN is_benchmark THEN 'Benchmark' ELSE 'Other' END AS entity_group FROM entity_metadata)
SELECT entity_code, entity_name, is_focus, is_benchmark, entity_group, region, capital FROM ent
