WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL)
SELECT entity_code, indicator_code, year, value, prev_year, prev_value, value - prev_value AS change,
       year - prev_year AS years_between
FROM (SELECT entity_code, indicator_code, year, value,
             lag(year) OVER (PARTITION BY entity_code, indicator_code ORDER BY year) AS prev_year,
             lag(value) OVER (PARTITION BY entity_code, indicator_code ORDER BY year) AS prev_value
      FROM staged) t
