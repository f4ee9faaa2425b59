WITH pieces AS (
    SELECT lokation_mastr_nummer AS home, 'unit' AS link_type,
           unnest(regexp_split_to_array(verknuepfte_einheiten_mastr_nummern, '[,|]')) AS piece
    FROM cur_locations
    UNION ALL
    SELECT lokation_mastr_nummer, 'connection',
           unnest(regexp_split_to_array(netzanschlusspunkte_mastr_nummern, '[,|]'))
    FROM cur_locations
),
homes AS (
    SELECT link_type, trim(piece, white_space) AS linked_id, min(home) AS home
    FROM pieces, constants WHERE linked_id <> '' AND trim(home, ' ') <> ''
    GROUP BY ALL HAVING count(DISTINCT home) = 1
),
repaired_points AS (
    SELECT melo, san, if(trim(sel, ' ') = '', coalesce(home, sel), sel) AS sel
    FROM bridge_at LEFT JOIN homes ON link_type = 'connection' AND linked_id = san
    WHERE moment = 0
),
repaired_units AS (
    SELECT kind, unit_id, whole_kw, if(trim(sel, ' ') <> '', sel, coalesce(home, sel)) AS sel
    FROM units_at LEFT JOIN homes ON link_type = 'unit' AND linked_id = unit_id
    WHERE moment = 0
),
repaired AS (
    SELECT melo AS meteringcode,
           bool_or(trim(sel, ' ') <> '') AND bool_or(trim(san, ' ') <> '') AS is_mapped,
           count(DISTINCT unit_id) FILTER (kind = 'solar') AS solar_units,
           coalesce(sum(whole_kw) FILTER (kind = 'solar'), 0)::DOUBLE AS total_solar_kwp,
           count(DISTINCT unit_id) FILTER (kind = 'storage') AS storage_units,
           coalesce(sum(whole_kw) FILTER (kind = 'storage'), 0)::DOUBLE AS total_storage_kw
    FROM repaired_points LEFT JOIN repaired_units USING (sel) GROUP BY melo
)
SELECT meteringcode, crm_customer_id, match_status AS old_status,
       CASE WHEN is_mapped IS NULL THEN match_status
            WHEN NOT is_mapped THEN 'INCOMPLETE_MASTR_MAPPING'
            WHEN r.solar_units + r.storage_units > 0 THEN 'MATCH'
            ELSE 'MISSING_UNITS' END AS new_status,
       r.solar_units, r.total_solar_kwp, r.storage_units, r.total_storage_kw,
       coalesce(r.solar_units + r.storage_units, 0) - coalesce(m.solar_units + m.storage_units, 0)
           AS unit_change
FROM matches AS m LEFT JOIN repaired AS r USING (meteringcode)
