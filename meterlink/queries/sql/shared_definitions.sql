-- The terms that all statements share. Each statement continues after this WITH clause.
WITH RECURSIVE
constants AS (
    SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS clock,
           (SELECT string_agg(chr(range::INTEGER), '') FROM range(1, 12289)
            WHERE regexp_full_match(chr(range::INTEGER), '[\t-\r\x1c-\x1f\x85\pZ]')) AS white_space,
           ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number_form,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}' AS date_form
),

-- Staged and current rows of all datasets, with their business columns in order as "fields".
listed_rows AS (
    SELECT 'netzanschlusspunkte' AS dataset, run_id, export_date, source_file,
           [netzanschlusspunkt_mastr_nummer, lokation_mastr_nummer, melo] AS fields,
           is_staged, record_hash AS stored_hash, created_at_utc, updated_at_utc
    FROM (SELECT *, true AS is_staged FROM stg_connections
          UNION ALL BY NAME SELECT *, false AS is_staged FROM cur_connections)
    UNION ALL
    SELECT 'lokationen', run_id, export_date, source_file,
           [lokation_mastr_nummer, verknuepfte_einheiten_mastr_nummern,
            netzanschlusspunkte_mastr_nummern],
           false, record_hash, created_at_utc, updated_at_utc
    FROM cur_locations
    UNION ALL
    SELECT dataset, run_id, export_date, source_file,
           [einheit_mastr_nummer, lokation_mastr_nummer, postleitzahl, ort, registrierungsdatum,
            inbetriebnahmedatum, bruttoleistung_raw, nettonennleistung_raw,
            zugeordnetewirkleistungwechselrichter_raw,
            coalesce(speicheramgleichenort, eegmastrnummer), namestromerzeugungseinheit],
           is_staged, record_hash, created_at_utc, updated_at_utc
    FROM (SELECT *, 'einheiten_solar' AS dataset, true AS is_staged FROM stg_solar_units
          UNION ALL BY NAME
          SELECT *, 'einheiten_solar' AS dataset, false AS is_staged FROM cur_solar_units
          UNION ALL BY NAME
          SELECT *, 'einheiten_stromspeicher' AS dataset, true AS is_staged FROM stg_storage_units
          UNION ALL BY NAME
          SELECT *, 'einheiten_stromspeicher' AS dataset, false AS is_staged FROM cur_storage_units)
),
hashed_rows AS (
    SELECT listed_rows.*, fields[1] AS record_key,
           [trim(coalesce(field, ''), white_space) FOR field IN fields] AS stripped,
           sha256(array_to_string(stripped, chr(31))) AS content_hash
    FROM listed_rows, constants
),
staged AS (
    SELECT dataset, run_id, export_date, source_file, record_key, content_hash AS record_hash,
           fields, stripped
    FROM hashed_rows WHERE is_staged
),
current_rows AS (
    SELECT dataset, record_key, stored_hash AS record_hash, export_date, source_file, run_id,
           created_at_utc, updated_at_utc, fields, content_hash
    FROM hashed_rows WHERE NOT is_staged
),

-- The row that stands for a key in a run; "turn" counts the key's runs.
winners AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, record_key ORDER BY run_id) AS turn
    FROM (
        SELECT *, count(*) OVER (PARTITION BY dataset, run_id, record_key) AS staged_rows
        FROM staged WHERE trim(record_key, ' ') <> ''
        QUALIFY 1 = row_number() OVER (
            PARTITION BY dataset, run_id, record_key
            ORDER BY source_file DESC, record_hash DESC, export_date DESC,
                     [coalesce('1' || field, '0') FOR field IN fields] DESC)
    )
),

-- The merge, one winner at a time: what the table "held" afterwards and what it held "before".
merge_steps AS (
    SELECT dataset, record_key, 0::BIGINT AS turn, NULL::VARCHAR AS run_id, 'stored' AS action,
           CASE WHEN fields IS NOT NULL THEN
               struct_pack(record_hash, export_date, source_file, current_rows.run_id,
                           created_at_utc, updated_at_utc, fields) END AS held,
           held AS before
    FROM current_rows
    FULL JOIN (SELECT DISTINCT dataset, record_key FROM winners) USING (dataset, record_key)
    UNION ALL
    SELECT w.dataset, w.record_key, w.turn, w.run_id,
           CASE WHEN s.held IS NULL THEN 'inserted'
                WHEN s.held.record_hash = w.record_hash THEN 'unchanged' ELSE 'updated' END,
           CASE WHEN s.held.record_hash = w.record_hash THEN s.held ELSE
               struct_pack(w.record_hash, w.export_date, w.source_file, w.run_id,
                           created_at_utc := if(s.held IS NULL, clock, s.held.created_at_utc),
                           updated_at_utc := clock, fields := w.fields) END,
           s.held
    FROM merge_steps AS s
    JOIN winners AS w
      ON w.dataset = s.dataset AND w.record_key = s.record_key AND w.turn = s.turn + 1, constants
),
merged AS (
    SELECT dataset, record_key, unnest(arg_max(held, turn)) FROM merge_steps
    GROUP BY dataset, record_key
),

-- The tables if every winner is written, whatever the stored hash.
touched AS (
    SELECT dataset, record_key, w.record_hash, w.export_date, w.source_file, w.run_id,
           if(c.fields IS NULL, clock, c.created_at_utc) AS created_at_utc,
           clock AS updated_at_utc, w.fields
    FROM winners AS w LEFT JOIN current_rows AS c USING (dataset, record_key), constants
    QUALIFY w.run_id = max(w.run_id) OVER (PARTITION BY dataset, record_key)
    UNION ALL
    SELECT * EXCLUDE (content_hash) FROM current_rows ANTI JOIN winners USING (dataset, record_key)
),

-- The registry at each "moment": 0 before any merge, then after each staged run.
moments AS (
    SELECT 0 AS moment, NULL::VARCHAR AS run_id
    UNION ALL
    SELECT row_number() OVER (ORDER BY run_id), run_id FROM (SELECT DISTINCT run_id FROM staged)
),
rows_at AS (
    SELECT moment, dataset, arg_max(held.fields, turn) AS fields
    FROM moments JOIN merge_steps AS s ON s.turn = 0 OR s.run_id <= moments.run_id
    WHERE held IS NOT NULL
    GROUP BY moment, dataset, record_key
),

-- Every text of a unit's date and power columns with the number or the day that it stands for.
readings AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, number_form)
                THEN try_cast(trim(text) AS DECIMAL(38, 18)) END AS number,
           CASE WHEN regexp_full_match(text, date_form) AND text >= '0001'
                THEN try_cast(text AS DATE) END AS day
    FROM (SELECT DISTINCT unnest(fields[5:9]) AS text FROM listed_rows), constants
),
units_at AS (
    SELECT moment, if(dataset = 'einheiten_solar', 'solar', 'storage') AS kind,
           fields[1] AS unit_id, fields[2] AS sel, fields[11] AS name, round(number) AS whole_kw
    FROM rows_at LEFT JOIN readings ON text = fields[7]
    WHERE dataset LIKE 'einheiten%'
),
bridge_at AS (
    SELECT moment, coalesce(fields[2], '') AS sel, fields[3] AS melo, fields[1] AS san
    FROM rows_at WHERE dataset = 'netzanschlusspunkte' AND trim(fields[3], ' ') <> ''
),
flags_at AS (
    SELECT moment, melo, bool_or(trim(sel, ' ') <> '') AS has_sel,
           bool_or(trim(san, ' ') <> '') AS has_san
    FROM bridge_at GROUP BY moment, melo
),
summary_at AS (
    SELECT moment, melo, max([sel, san])[1] AS sel, max([sel, san])[2] AS san,
           list_sort(list(DISTINCT sel)) AS sel_list, list_sort(list(DISTINCT san)) AS san_list,
           count(DISTINCT unit_id) FILTER (kind = 'solar') AS solar_units,
           coalesce(sum(whole_kw) FILTER (kind = 'solar'), 0)::DOUBLE AS total_solar_kwp,
           count(DISTINCT unit_id) FILTER (kind = 'storage') AS storage_units,
           coalesce(sum(whole_kw) FILTER (kind = 'storage'), 0)::DOUBLE AS total_storage_kw,
           list_sort(list_distinct(list(if(kind = 'solar', name, NULL)))) AS solar_names,
           list_sort(list_distinct(list(if(kind = 'storage', name, NULL)))) AS storage_names,
           list_sort(list_distinct(list(if(kind = 'solar', unit_id, NULL)))) AS raw_solar_list,
           list_sort(list_distinct(list(if(kind = 'storage', unit_id, NULL)))) AS raw_storage_list
    FROM bridge_at LEFT JOIN units_at USING (moment, sel)
    GROUP BY moment, melo
),
match_at AS (
    SELECT moments.moment, c.* EXCLUDE (reviewed_melo), s.* EXCLUDE (moment, sel_list, san_list),
           (f.melo IS NOT NULL)::INTEGER AS melo_present_in_mastr,
           (has_sel IS TRUE)::INTEGER AS has_sel_in_mastr,
           (has_san IS TRUE)::INTEGER AS has_san_in_mastr,
           CASE WHEN meteringcode IS NULL THEN 'CUSTOMER_NO_MELO'
                WHEN f.melo IS NULL THEN 'NO_MATCH'
                WHEN has_sel AND has_san AND solar_units + storage_units > 0 THEN 'MATCH'
                WHEN has_sel AND has_san THEN 'MISSING_UNITS'
                ELSE 'INCOMPLETE_MASTR_MAPPING' END AS match_status
    FROM moments CROSS JOIN crm_customers AS c
    LEFT JOIN summary_at AS s ON s.moment = moments.moment AND s.melo = meteringcode
    LEFT JOIN flags_at AS f ON f.moment = moments.moment AND f.melo = meteringcode
),

-- The registry as it stands.
summary AS (SELECT * EXCLUDE (moment) FROM summary_at WHERE moment = 0),
matches AS (SELECT * EXCLUDE (moment) FROM match_at WHERE moment = 0),
points AS (
    SELECT netzanschlusspunkt_mastr_nummer AS san, lokation_mastr_nummer AS sel, melo
    FROM cur_connections
),
meters AS (SELECT DISTINCT melo FROM points WHERE trim(melo, ' ') <> ''),
links AS (
    SELECT DISTINCT melo, sel FROM points WHERE trim(melo, ' ') <> '' AND trim(sel, ' ') <> ''
),
units AS (
    SELECT if(dataset = 'einheiten_solar', 'solar', 'storage') AS kind, record_key AS unit_id,
           fields[2] AS sel, fields, nullif(stripped[3], '') AS postcode,
           lower(nullif(stripped[4], '')) AS town, registered.day AS registered_on,
           commissioned.day AS commissioned_on, round(power.number, 3) AS kw
    FROM hashed_rows
    LEFT JOIN readings AS registered ON registered.text = fields[5]
    LEFT JOIN readings AS commissioned ON commissioned.text = fields[6]
    LEFT JOIN readings AS power ON power.text = fields[7]
    WHERE dataset LIKE 'einheiten%' AND NOT is_staged
),
customers AS (
    SELECT crm_customers.*, row_number() OVER () AS customer_row,
           nullif(trim(abn_plz, white_space), '') AS postcode,
           lower(nullif(trim(abn_ort, white_space), '')) AS town
    FROM crm_customers, constants
),
codes AS (
    SELECT meteringcode, count(*) AS customers FROM crm_customers
    WHERE trim(meteringcode, ' ') <> '' GROUP BY meteringcode
),
unmatched_codes AS (SELECT * FROM codes ANTI JOIN meters ON melo = meteringcode),

-- Unmatched codes with the meters that have the same letters and digits.
normal_pairs AS (
    SELECT DISTINCT meteringcode, melo, normal_code, customers
    FROM (SELECT melo, upper(regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g')) AS normal_code
          FROM (SELECT melo, unnest(string_split(melo, '|')) AS piece FROM meters))
    JOIN unmatched_codes
      ON normal_code = upper(regexp_replace(meteringcode, '[^a-zA-Z0-9]', '', 'g'))
    WHERE normal_code <> ''
),

-- Unmatched codes with the meters within two edits. DuckDB counts edits in bytes, so each character
-- in use is first given a one-byte stand-in.
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY place) AS letters,
           string_agg(chr(place::INTEGER), '' ORDER BY place) AS stand_ins
    FROM (
        SELECT letter, row_number() OVER () AS place
        FROM (SELECT unnest(string_split(meteringcode, '')) AS letter FROM unmatched_codes
              UNION SELECT unnest(string_split(melo, '')) FROM meters)
    )
),
near_pairs AS (
    SELECT meteringcode, melo, levenshtein(probe, target)::INTEGER AS distance
    FROM (SELECT meteringcode, translate(meteringcode, letters, stand_ins) AS probe
          FROM unmatched_codes, alphabet),
         (SELECT melo, translate(melo, letters, stand_ins) AS target FROM meters, alphabet)
    WHERE distance <= 2
),

ledger AS (
    SELECT run_id, first.logged_at AS fetch_ts_utc, first.download_page_url, first.download_url,
           first.local_filename, first.file_size_bytes, first.sha256, first.export_date,
           coalesce(last.status, 'STARTED') AS status,
           if(last.status = 'FAILED', left(last.error_message, 8000), NULL) AS error_message
    FROM (SELECT DISTINCT ON (run_id) * FROM run_events WHERE status = 'STARTED'
          ORDER BY logged_at, event_id) AS first
    LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM run_events WHERE status IN ('SUCCESS', 'FAILED')
               ORDER BY logged_at DESC, event_id DESC) AS last USING (run_id)
),
page_links AS (
    SELECT DISTINCT fetch_id, fetched_at, url,
           nullif(regexp_extract(url, 'Gesamtdatenexport_([0-9]{8})_', 1), '') AS link_date
    FROM (
        SELECT *, unnest(regexp_extract_all(
            html, '[hH][tT][tT][pP][sS]?://[^\t-\r\x1c-\x1f\x85\pZ"'']+\.[zZ][iI][pP]')) AS url
        FROM download_pages WHERE http_status BETWEEN 200 AND 399
    )
)
