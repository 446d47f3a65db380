WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL)
SELECT entity_code, indicator_code, y AS year,
       v + (next_v - v) * (y - year) / (next_year - year) AS value
FROM (SELECT entity_code, indicator_code, year, CAST(value AS DOUBLE) AS v,
             lead(year) OVER (PARTITION BY entity_code, indicator_code ORDER BY year) AS next_year,
             lead(CAST(value AS DOUBLE)) OVER (PARTITION BY entity_code, indicator_code ORDER BY year) AS next_v
      FROM staged) t, LATERAL generate_series(year + 1, next_year - 1) g(y)
WHERE next_year > year + 1
