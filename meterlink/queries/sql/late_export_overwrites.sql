SELECT dataset, record_key, run_id, held.export_date AS export_date,
       held.record_hash AS record_hash,
       before.export_date AS replaced_export_date, before.record_hash AS replaced_hash
FROM merge_steps
WHERE action = 'updated' AND held.export_date < before.export_date
  AND regexp_full_match(held.export_date, '[0-9]{8}')
  AND regexp_full_match(before.export_date, '[0-9]{8}')
