WITH marked AS (
    SELECT *, record_hash IS DISTINCT FROM lag(record_hash) OVER by_run AS starts_version
    FROM winners WHERE dataset = 'netzanschlusspunkte'
    WINDOW by_run AS (PARTITION BY record_key ORDER BY run_id)
),
numbered AS (
    SELECT *, (count(*) FILTER (starts_version) OVER by_run)::INTEGER AS version FROM marked
    WINDOW by_run AS (PARTITION BY record_key ORDER BY run_id)
)
SELECT record_key AS san, version, arg_min(fields, run_id)[2] AS sel,
       arg_min(fields, run_id)[3] AS melo, min(run_id) AS valid_from_run,
       lead(min(run_id)) OVER (PARTITION BY record_key ORDER BY version) AS valid_to_run,
       count(*) AS runs_seen
FROM numbered GROUP BY record_key, version
