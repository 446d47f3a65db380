WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL),
ent AS (SELECT *, CASE WHEN is_focus THEN 'Focus' WHEN is_benchmark THEN 'Benchmark' ELSE 'Other' END AS entity_group FROM entity_metadata),
fact AS (
  SELECT s.entity_code, e.entity_name, e.entity_group, s.indicator_code, i.indicator_name,
         i.category, s.year, s.value, i.unit, s.loaded_at
  FROM staged s JOIN ent e ON s.entity_code = e.entity_code
  JOIN indicator_metadata i ON s.indicator_code = i.indicator_code)
SELECT f.entity_code, n.indicator_code, n.indicator_latest_year,
       (SELECT max(year) FROM fact x WHERE x.entity_code = f.entity_code AND x.indicator_code = n.indicator_code)
         AS entity_latest_year
FROM (SELECT DISTINCT entity_code FROM fact WHERE entity_group = 'Focus') f
CROSS JOIN (SELECT indicator_code, max(year) AS indicator_latest_year FROM fact GROUP BY indicator_code) n
WHERE NOT EXISTS (SELECT 1 FROM fact x WHERE x.entity_code = f.entity_code
                  AND x.indicator_code = n.indicator_code AND x.year = n.indicator_latest_year)
