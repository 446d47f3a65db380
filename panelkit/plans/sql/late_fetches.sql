SELECT p.fetch_id, q.run_id, p.fetched_at, n.next_run_id, n.next_run_started_at
FROM (SELECT DISTINCT fetch_id, request_id, fetched_at FROM feed_pages) p
JOIN feed_requests q ON q.request_id = p.request_id
JOIN (SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run_id,
             lead(started_at) OVER (ORDER BY run_id) AS next_run_started_at FROM feed_runs) n ON n.run_id = q.run_id
WHERE p.fetched_at > n.next_run_started_at
