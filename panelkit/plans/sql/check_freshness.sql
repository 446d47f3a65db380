SELECT last_loaded_at, TIMESTAMPTZ '2025-07-01 00:00:00+00' - last_loaded_at AS age,
       CASE WHEN (TIMESTAMPTZ '2025-07-01 00:00:00+00' - last_loaded_at) IS NULL THEN 'error' WHEN (TIMESTAMPTZ '2025-07-01 00:00:00+00' - last_loaded_at) > INTERVAL 72 HOUR THEN 'error' WHEN (TIMESTAMPTZ '2025-07-01 00:00:00+00' - last_loaded_at) > INTERVAL 24 HOUR THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max(loaded_at) AS last_loaded_at FROM landing_observations) t
