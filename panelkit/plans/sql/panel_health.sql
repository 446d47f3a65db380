WITH staged AS (SELECT * FROM landing_observations WHERE value IS NOT NULL)
SELECT max(loaded_at) AS last_refresh_at, TIMESTAMPTZ '2025-07-01 00:00:00+00' - max(loaded_at) AS time_since_refresh,
       count(*) AS total_observations, count(DISTINCT entity_code) AS entities_present,
       count(DISTINCT indicator_code) AS indicators_present, min(year) AS earliest_year, max(year) AS latest_year
FROM staged
