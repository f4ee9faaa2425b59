SELECT DISTINCT record_key AS unit_id, record_hash, nullif(stripped[2], '') AS sel,
       nullif(stripped[7], '') AS gross_power, nullif(stripped[11], '') AS unit_name
FROM staged WHERE dataset = 'einheiten_solar' AND trim(record_key, ' ') <> ''
