WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL),
ent AS (SELECT *, CASE WHEN is_focus THEN 'Focus' WHEN is_benchmark THEN 'Benchmark' ELSE 'Other' END AS entity_group FROM entity_metadata),
fact AS (
  SELECT s.entity_code, e.entity_name, e.entity_group, s.indicator_code, i.indicator_name,
         i.category, s.year, s.value, i.unit, s.loaded_at
  FROM staged s JOIN ent e ON s.entity_code = e.entity_code
  JOIN indicator_metadata i ON s.indicator_code = i.indicator_code)
SELECT 'fact_observations' AS relation, 'entity_code' AS column_name, entity_code AS value, year FROM fact
WHERE entity_code IS NOT NULL AND entity_code NOT IN (SELECT entity_code FROM ent WHERE entity_code IS NOT NULL)
UNION ALL
SELECT 'fact_observations', 'indicator_code', indicator_code, year FROM fact
WHERE indicator_code IS NOT NULL AND indicator_code NOT IN (SELECT indicator_code FROM indicator_metadata WHERE indicator_code IS NOT NULL)
