SELECT melo, kind, unit_id, units.sel, fields[11] AS unit_name, kw::DOUBLE AS kw,
       count(*) AS connections
FROM points JOIN units ON units.sel = coalesce(points.sel, '')
WHERE trim(melo, ' ') <> ''
GROUP BY ALL
