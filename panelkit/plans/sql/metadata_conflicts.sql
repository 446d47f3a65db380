SELECT 'entity' AS list, entity_code AS code, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM entity_metadata x WHERE x.entity_code = e.entity_code) d) AS n_variants,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM entity_metadata x WHERE x.entity_code = e.entity_code) d) > 1 AS conflicting
FROM entity_metadata e GROUP BY entity_code HAVING count(*) > 1
UNION ALL
SELECT 'indicator', indicator_code, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM indicator_metadata x WHERE x.indicator_code = i.indicator_code) d),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM indicator_metadata x WHERE x.indicator_code = i.indicator_code) d) > 1
FROM indicator_metadata i GROUP BY indicator_code HAVING count(*) > 1
