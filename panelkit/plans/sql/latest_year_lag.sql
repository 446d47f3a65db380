WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL)
SELECT s.entity_code, s.indicator_code, s.latest_year, i.indicator_latest_year,
       i.indicator_latest_year - s.latest_year AS lag
FROM (SELECT entity_code, indicator_code, max(year) AS latest_year FROM staged GROUP BY 1, 2) s
JOIN (SELECT indicator_code, max(year) AS indicator_latest_year FROM staged GROUP BY 1) i
  ON s.indicator_code = i.indicator_code
