WITH tracked AS (SELECT DISTINCT entity_code FROM entity_metadata WHERE coalesce(is_focus, false) OR coalesce(is_benchmark, false))
SELECT t.entity_code, i.indicator_code FROM tracked t CROSS JOIN (SELECT DISTINCT indicator_code FROM indicator_metadata) i
