SELECT l.object_key, l.run_id, l.pair, r.attempt, r.scheduled_for, min(l.landed_at) AS first_landed_at
FROM ticker_landings l JOIN extraction_runs r ON l.run_id = r.run_id
WHERE r.status = 'failed'
GROUP BY l.object_key, l.run_id, l.pair, r.attempt, r.scheduled_for
