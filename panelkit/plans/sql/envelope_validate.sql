WITH pages AS (SELECT DISTINCT * FROM feed_pages),
pinfo AS (
  SELECT fetch_id, request_id, page, reason, meta_object, n_records,
         CASE WHEN NOT meta_object THEN NULL
              WHEN pages_type IS NULL OR pages_type = 'NULL' THEN 1
              WHEN pages_type = 'VARCHAR' AND pages_text = '' THEN 1
              WHEN pages_type = 'VARCHAR' AND regexp_full_match(pages_text, '[0-9]+') THEN greatest(TRY_CAST(pages_text AS INTEGER), 1)
              WHEN pages_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER') THEN greatest(TRY_CAST(TRY_CAST(pages_text AS DOUBLE) AS INTEGER), 1)
         END AS cnt
  FROM (
    SELECT fetch_id, request_id, page,
           CASE WHEN http_status <> 200 THEN 'http' WHEN body IS NULL THEN 'no_body'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) <> 'ARRAY' OR json_array_length(body) <> 2 THEN 'not_pair' END AS reason,
           CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 2
                THEN json_type(json_extract(body, '$[0]')) = 'OBJECT' ELSE false END AS meta_object,
           CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 2
                THEN json_type(json_extract(body, '$[0].pages')) END AS pages_type,
           CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 2
                THEN json_extract_string(body, '$[0].pages') END AS pages_text,
           CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) = 2
                THEN CASE json_type(json_extract(body, '$[1]')) WHEN 'ARRAY' THEN json_array_length(json_extract(body, '$[1]'))
                                                               WHEN 'NULL' THEN 0 END END AS n_records
    FROM pages) x)
SELECT fetch_id, request_id, page, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN cnt END AS pages,
       CASE WHEN reason IS NULL THEN n_records END AS n_records
FROM pinfo
