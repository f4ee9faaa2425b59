SELECT coalesce(sel, '') AS sel, melo, san,
       count(DISTINCT sel) FILTER (trim(sel, ' ') <> '') OVER meter AS meter_locations,
       count(*) OVER meter AS meter_connections,
       (count(*) FILTER (trim(sel, ' ') <> '') OVER meter > 0)::INTEGER AS has_sel_in_mastr,
       (count(*) FILTER (trim(san, ' ') <> '') OVER meter > 0)::INTEGER AS has_san_in_mastr
FROM points WHERE trim(melo, ' ') <> ''
WINDOW meter AS (PARTITION BY melo)
