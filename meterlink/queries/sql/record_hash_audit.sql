SELECT dataset, record_key, if(record_hash IS NULL, 'missing', 'stale') AS problem,
       record_hash AS stored_hash, content_hash AS actual_hash
FROM current_rows WHERE record_hash IS DISTINCT FROM content_hash
