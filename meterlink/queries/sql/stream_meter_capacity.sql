WITH states AS (
    SELECT record_key AS unit_id, fields[2] AS sel, round(number) AS whole_kw
    FROM touched LEFT JOIN readings ON text = fields[7] WHERE dataset = 'einheiten_solar'
)
SELECT melo, count(DISTINCT unit_id) AS solar_units,
       coalesce(sum(whole_kw), 0)::DOUBLE AS total_solar_kwp
FROM points LEFT JOIN states ON states.sel = coalesce(points.sel, '')
WHERE trim(melo, ' ') <> '' GROUP BY melo
