WITH pieces AS (
    SELECT lokation_mastr_nummer AS sel, 'unit' AS link_type,
           unnest(regexp_split_to_array(verknuepfte_einheiten_mastr_nummern, '[,|]')) AS piece
    FROM cur_locations
    UNION ALL
    SELECT lokation_mastr_nummer, 'connection',
           unnest(regexp_split_to_array(netzanschlusspunkte_mastr_nummern, '[,|]'))
    FROM cur_locations
),
listed AS (
    SELECT DISTINCT sel, link_type, trim(piece, white_space) AS linked_id,
           true AS is_listed
    FROM pieces, constants WHERE linked_id <> ''
),
records AS (
    SELECT sel, 'unit' AS link_type, unit_id AS linked_id FROM units
    UNION SELECT sel, 'connection', san FROM points
),
actual AS (SELECT *, true AS is_actual FROM records WHERE trim(sel, ' ') <> '')
SELECT sel, link_type, linked_id,
       CASE WHEN is_listed AND is_actual THEN 'confirmed'
            WHEN is_listed AND is_known THEN 'points_elsewhere'
            WHEN is_listed THEN 'unknown_id'
            WHEN sel IN (SELECT lokation_mastr_nummer FROM cur_locations) THEN 'not_listed'
            ELSE 'unknown_location' END AS state
FROM listed FULL JOIN actual USING (sel, link_type, linked_id)
LEFT JOIN (SELECT DISTINCT link_type, linked_id, true AS is_known FROM records)
    USING (link_type, linked_id)
