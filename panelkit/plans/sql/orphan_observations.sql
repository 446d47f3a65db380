WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL)
SELECT entity_code, indicator_code, year, value,
       CASE WHEN NOT e_known AND NOT i_known THEN 'unknown_both'
            WHEN NOT e_known THEN 'unknown_entity' ELSE 'unknown_indicator' END AS reason
FROM (SELECT *, entity_code IN (SELECT entity_code FROM entity_metadata) AS e_known,
             indicator_code IN (SELECT indicator_code FROM indicator_metadata) AS i_known FROM staged) t
WHERE NOT e_known OR NOT i_known
