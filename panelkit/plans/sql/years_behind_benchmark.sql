WITH fact AS (
  SELECT l.entity_code, l.indicator_code, l.year, l.value,
         CASE WHEN e.is_focus THEN 'Focus' WHEN e.is_benchmark THEN 'Benchmark' ELSE 'Other' END AS entity_group
  FROM landing_observations l JOIN entity_metadata e USING (entity_code) JOIN indicator_metadata i USING (indicator_code)
  WHERE l.value IS NOT NULL),
average AS (SELECT indicator_code, year, avg(value) AS average FROM fact WHERE entity_group = 'Benchmark' GROUP BY ALL),
polarity AS (SELECT indicator_code, bool_or(coalesce(NOT is_higher_better, false)) AS lower_is_better
  FROM indicator_metadata GROUP BY indicator_code),
latest AS (SELECT entity_code, indicator_code, max(year) AS year, max_by(value, year) AS value
  FROM fact WHERE entity_group = 'Focus' GROUP BY ALL)
SELECT l.entity_code, l.indicator_code, l.year, l.value, max(a.year) AS matched_year, l.year - max(a.year) AS years_behind
FROM latest l JOIN average own ON own.indicator_code = l.indicator_code AND own.year = l.year
JOIN polarity p ON p.indicator_code = l.indicator_code
LEFT JOIN average a ON a.indicator_code = l.indicator_code AND a.year <= l.year
  AND CASE WHEN p.lower_is_better THEN a.average >= l.value ELSE a.average <= l.value END
GROUP BY l.entity_code, l.indicator_code, l.year, l.value
