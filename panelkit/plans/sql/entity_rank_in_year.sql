WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL),
rr AS (SELECT * FROM staged WHERE entity_code IN (SELECT entity_code FROM entity_metadata)
  AND indicator_code IN (SELECT indicator_code FROM indicator_metadata)),
polarity AS (SELECT indicator_code, bool_or(coalesce(NOT is_higher_better, false)) AS lower_is_better
  FROM indicator_metadata GROUP BY indicator_code)
SELECT entity_code, indicator_code, year, value,
       rank() OVER (PARTITION BY indicator_code, year
                    ORDER BY CASE WHEN lower_is_better THEN value ELSE -value END) AS rank,
       count(*) OVER (PARTITION BY indicator_code, year) AS n_ranked
FROM rr JOIN polarity USING (indicator_code)
