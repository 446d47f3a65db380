WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL),
ent AS (SELECT *, CASE WHEN is_focus THEN 'Focus' WHEN is_benchmark THEN 'Benchmark' ELSE 'Other' END AS entity_group FROM entity_metadata),
fact AS (
  SELECT s.entity_code, e.entity_name, e.entity_group, s.indicator_code, i.indicator_name,
         i.category, s.year, s.value, i.unit, s.loaded_at
  FROM staged s JOIN ent e ON s.entity_code = e.entity_code
  JOIN indicator_metadata i ON s.indicator_code = i.indicator_code),
bench AS (SELECT indicator_code, year, avg(value) AS benchmark_avg_value, count(*) AS benchmark_entity_count
  FROM fact WHERE entity_group = 'Benchmark' GROUP BY indicator_code, year)
SELECT * FROM bench
