WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL),
ent AS (SELECT *, CASE WHEN is_focus THEN 'Focus' WHEN is_benchmark THEN 'Benchmark' ELSE 'Other' END AS entity_group FROM entity_metadata),
fact AS (
  SELECT s.entity_code, e.entity_name, e.entity_group, s.indicator_code, i.indicator_name,
         i.category, s.year, s.value, i.unit, s.loaded_at
  FROM staged s JOIN ent e ON s.entity_code = e.entity_code
  JOIN indicator_metadata i ON s.indicator_code = i.indicator_code)
SELECT entity_code, map_from_entries(list(struct_pack(k := indicator_code, v := value))) AS latest_values,
       map_from_entries(list(struct_pack(k := indicator_code, v := year))) AS latest_years
FROM (SELECT DISTINCT entity_code, indicator_code, year, value FROM
        (SELECT *, max(year) OVER (PARTITION BY entity_code, indicator_code) AS newest FROM fact) t
      WHERE year = newest) l
GROUP BY entity_code
