WITH RECURSIVE pages AS (SELECT DISTINCT * FROM feed_pages),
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
    FROM pages) x),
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
      AND json_type(json_extract(body, '$[1]')) = 'ARRAY') y),
baddate AS (SELECT DISTINCT fetch_id FROM recs WHERE (value IS NOT NULL AND coalesce(date, '') <> '' AND coalesce(entity_code, '') <> '') AND NOT (regexp_full_match(date, '[+-]?[0-9]+') AND TRY_CAST(date AS INTEGER) IS NOT NULL)),
wpage AS (
  SELECT p.fetch_id, p.request_id, p.page, p.n_records, p.cnt,
         coalesce(p.reason, CASE WHEN p.meta_object AND p.cnt IS NULL THEN 'bad_pages' END,
                  CASE WHEN b.fetch_id IS NOT NULL THEN 'bad_date' END) AS fail
  FROM pinfo p LEFT JOIN baddate b ON p.fetch_id = b.fetch_id),
w(request_id, p, cnt, state, reason, fid) AS (
  SELECT request_id, 1, 1, 'go', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT) FROM feed_requests
  UNION ALL
  SELECT w.request_id,
         CASE WHEN x.page IS NOT NULL AND x.fail IS NULL AND coalesce(x.n_records, 1) <> 0
                   AND w.p < coalesce(x.cnt, w.cnt) THEN w.p + 1 ELSE w.p END,
         coalesce(x.cnt, w.cnt),
         CASE WHEN x.page IS NULL OR x.fail IS NOT NULL THEN 'fail'
              WHEN coalesce(x.n_records, 1) = 0 OR w.p >= coalesce(x.cnt, w.cnt) THEN 'ok' ELSE 'go' END,
         CASE WHEN x.page IS NULL THEN 'missing_page' ELSE x.fail END,
         x.fetch_id
  FROM w LEFT JOIN wpage x ON x.request_id = w.request_id AND x.page = w.p
  WHERE w.state = 'go'),
walk AS (
  SELECT q.*, w.state = 'ok' AS ok, w.p AS pages_read,
         CASE WHEN w.state = 'fail' THEN w.p END AS failed_page,
         CASE WHEN w.state = 'fail' THEN w.reason END AS fail_reason,
         CASE WHEN w.state = 'fail' THEN w.fid END AS failed_fetch_id
  FROM w JOIN feed_requests q ON q.request_id = w.request_id WHERE w.state <> 'go'),
records AS (
  SELECT k.run_id, r.request_id, r.page, r.pos, r.entity_code,
         coalesce(nullif(r.indicator_id, ''), k.indicator_code) AS indicator_code,
         CAST(r.date AS INTEGER) AS year, r.value, nullif(r.unit, '') AS unit,
         nullif(r.obs_status, '') AS obs_status, r."decimal" AS decimal_places,
         k.indicator_code AS request_indicator
  FROM recs r JOIN walk k ON r.request_id = k.request_id
  WHERE k.ok AND r.page BETWEEN 1 AND k.pages_read AND (r.value IS NOT NULL AND coalesce(r.date, '') <> '' AND coalesce(r.entity_code, '') <> '')),
applied AS (
  SELECT run_id, indicator_code, bool_and(group_ok) AS applied FROM (
    SELECT run_id, indicator_code, entity_codes, bool_or(ok) AS group_ok FROM walk
    GROUP BY run_id, indicator_code, entity_codes) g GROUP BY run_id, indicator_code),
batch AS (SELECT r.* FROM records r JOIN applied a
  ON r.run_id = a.run_id AND r.request_indicator = a.indicator_code WHERE a.applied)
SELECT run_id, entity_code, indicator_code, year, count(*) AS n,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
       arg_max(value, (request_id, page, pos)) AS kept_value
FROM batch GROUP BY run_id, entity_code, indicator_code, year HAVING count(*) > 1
