SELECT kind, unit_id,
       CASE WHEN coalesce(trim(units.sel, ' '), '') = '' THEN 'no_location'
            WHEN count(san) = 0 THEN 'no_connection'
            WHEN count(*) FILTER (trim(melo, ' ') <> '') = 0 THEN 'no_meter' END AS reason,
       units.sel, fields[3] AS postleitzahl, kw::DOUBLE AS kw, count(san) AS connections
FROM units
LEFT JOIN (SELECT * FROM points WHERE trim(sel, ' ') <> '') AS located ON located.sel = units.sel
GROUP BY kind, unit_id, units.sel, fields, units.kw
HAVING reason IS NOT NULL
