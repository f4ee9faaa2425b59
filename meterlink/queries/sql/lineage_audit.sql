SELECT dataset, run_id, coalesce(status, 'UNKNOWN') AS run_status, count(*) AS current_rows,
       max(updated_at_utc) AS last_updated_at,
       count(status) FILTER (c.export_date IS DISTINCT FROM ledger.export_date) AS other_export_rows
FROM current_rows AS c LEFT JOIN ledger USING (run_id)
GROUP BY dataset, run_id, status
