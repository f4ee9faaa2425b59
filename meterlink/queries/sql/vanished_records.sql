WITH dated AS (SELECT * FROM staged WHERE regexp_full_match(export_date, '[0-9]{8}')),
newest AS (SELECT * FROM dated QUALIFY export_date = max(export_date) OVER (PARTITION BY dataset))
SELECT dataset, record_key,
       (SELECT max(export_date) FROM dated
        WHERE dated.dataset = c.dataset AND dated.record_key = c.record_key) AS last_seen_export,
       export_date AS stored_export_date
FROM current_rows AS c ANTI JOIN newest USING (dataset, record_key)
WHERE dataset IN (SELECT dataset FROM dated)
