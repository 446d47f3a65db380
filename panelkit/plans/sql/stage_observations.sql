SELECT * FROM landing_observations WHERE value IS NOT NULL
