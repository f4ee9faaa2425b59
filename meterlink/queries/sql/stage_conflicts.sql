WITH numbered AS (
    SELECT *, max(source_file) OVER (PARTITION BY dataset, run_id, record_key) AS winner_file,
           regexp_extract_all(source_file, '[0-9]+')[-1] AS digits,
           coalesce(lpad(digits, (max(length(source_file)) OVER ())::INTEGER, '0'), '') AS number
    FROM staged WHERE trim(record_key, ' ') <> ''
)
SELECT dataset, run_id, record_key, count(*) AS staged_rows,
       count(DISTINCT record_hash) AS versions, winner_file,
       count(DISTINCT record_hash) FILTER (source_file = winner_file) > 1 AS tied,
       max([number, source_file])[2] AS highest_file
FROM numbered
GROUP BY dataset, run_id, record_key, winner_file
HAVING versions > 1
