WITH loads AS (
    SELECT dataset, run_id, count(*) AS staged_rows,
           count(*) FILTER (coalesce(trim(record_key, ' '), '') = '') AS blank_key_rows
    FROM staged GROUP BY dataset, run_id
)
SELECT dataset, run_id, staged_rows, blank_key_rows,
       staged_rows - blank_key_rows - count(action) AS duplicate_rows,
       count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'unchanged') AS unchanged
FROM loads LEFT JOIN merge_steps USING (dataset, run_id)
GROUP BY dataset, run_id, staged_rows, blank_key_rows
