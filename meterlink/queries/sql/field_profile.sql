WITH cells AS (
    SELECT 'netzanschlusspunkte' AS dataset, * FROM stg_connections
    UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id, export_date, source_file))))
    UNION ALL
    SELECT 'einheiten_solar', * FROM stg_solar_units
    UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id, export_date, source_file))))
    UNION ALL
    SELECT 'einheiten_stromspeicher', * FROM stg_storage_units
    UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id, export_date, source_file))))
)
SELECT dataset, run_id, column_name, count(*) AS staged_rows,
       count(*) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(DISTINCT text) AS distinct_values, min(text) AS min_value, max(text) AS max_value,
       max(length(text))::INTEGER AS max_length
FROM (SELECT *, if(trim(value, ' ') <> '', value, NULL) AS text FROM cells)
GROUP BY dataset, run_id, column_name
