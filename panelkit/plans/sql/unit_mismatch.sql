WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL)
SELECT s.indicator_code, s.unit AS landing_unit, m.unit AS metadata_unit, count(*) AS n_rows
FROM staged s JOIN (SELECT DISTINCT indicator_code, unit FROM indicator_metadata) m ON s.indicator_code = m.indicator_code
WHERE s.unit IS NOT NULL AND s.unit IS DISTINCT FROM m.unit
GROUP BY s.indicator_code, s.unit, m.unit
