WITH pages AS (SELECT DISTINCT * FROM feed_pages),
recs AS (
  SELECT fetch_id, request_id, page, pos,
         json_extract_string(rec, '$.countryiso3code') AS entity_code,
         json_extract_string(rec, '$.date') AS date,
         TRY_CAST(json_extract_string(rec, '$.value') AS DECIMAL(38,18)) AS value,
         json_extract_string(rec, '$.indicator.id') AS indicator_id,
         json_extract_string(rec, '$.unit') AS unit,
         json_extract_string(rec, '$.obs_status') AS obs_status,
         TRY_CAST(json_extract_string(rec, '$.decimal') AS INTEGER) AS "decimal"
  FROM (
    SELECT fetch_id, request_id, page, unnest(json_extract(body, '$[1][*]')) AS rec,
           generate_subscripts(json_extract(body, '$[1][*]'), 1) - 1 AS pos
    FROM pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 2
      AND json_type(json_extract(body, '$[1]')) = 'ARRAY') y)
SELECT * FROM recs WHERE (value IS NOT NULL AND coalesce(date, '') <> '' AND coalesce(entity_code, '') <> '')
