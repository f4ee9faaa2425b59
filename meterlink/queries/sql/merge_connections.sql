SELECT record_key AS netzanschlusspunkt_mastr_nummer, record_hash, export_date, source_file, run_id,
       created_at_utc, updated_at_utc, fields[2] AS lokation_mastr_nummer, fields[3] AS melo
FROM merged WHERE dataset = 'netzanschlusspunkte'
