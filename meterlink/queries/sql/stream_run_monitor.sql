WITH starts AS (
    SELECT run_id, min(logged_at) AS started_at FROM run_events
    WHERE status = 'STARTED' GROUP BY run_id
),
ends AS (
    SELECT DISTINCT ON (run_id) run_id, logged_at AS ended_at, status AS end_status FROM run_events
    WHERE status IN ('SUCCESS', 'FAILED') ORDER BY logged_at DESC, event_id DESC
)
SELECT run_id, started_at, ended_at, end_status,
       CASE WHEN started_at IS NULL THEN 'NO_START' WHEN ended_at IS NULL THEN 'NO_END'
            WHEN end_status = 'FAILED' THEN 'FAILED'
            WHEN epoch_us(ended_at) - epoch_us(started_at) > 7200000000 THEN 'SLOW'
            ELSE 'OK' END AS alert
FROM starts FULL JOIN ends USING (run_id)
