WITH solar AS (SELECT * FROM staged WHERE dataset = 'einheiten_solar'),
exports AS (
    SELECT export_date, max(run_id) AS run_id, rank() OVER (ORDER BY export_date DESC) AS age
    FROM solar WHERE regexp_full_match(export_date, '[0-9]{8}') GROUP BY export_date
),
sides AS (
    SELECT DISTINCT ON (age, record_key) age, record_key AS unit_id, record_hash, stripped
    FROM solar JOIN exports USING (export_date, run_id)
    WHERE trim(record_key, ' ') <> '' AND (SELECT count(*) FROM exports) >= 2
    ORDER BY source_file DESC, record_hash DESC
)
SELECT unit_id,
       CASE WHEN old.age IS NULL THEN 'added' WHEN new.age IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old.record_hash AS old_hash, new.record_hash AS new_hash,
       list_filter(
           ['einheit_mastr_nummer', 'lokation_mastr_nummer', 'postleitzahl', 'ort',
            'registrierungsdatum', 'inbetriebnahmedatum', 'bruttoleistung_raw',
            'nettonennleistung_raw', 'zugeordnetewirkleistungwechselrichter_raw',
            'speicheramgleichenort', 'namestromerzeugungseinheit'],
           lambda name, i: old.stripped[i] <> new.stripped[i]) AS changed_columns
FROM (SELECT * FROM sides WHERE age = 2) AS old
FULL JOIN (SELECT * FROM sides WHERE age = 1) AS new USING (unit_id)
WHERE old.record_hash IS DISTINCT FROM new.record_hash
