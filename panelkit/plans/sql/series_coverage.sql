WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL)
SELECT entity_code, indicator_code, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
       max(year) - min(year) + 1 - count(*) AS n_missing
FROM staged GROUP BY entity_code, indicator_code
