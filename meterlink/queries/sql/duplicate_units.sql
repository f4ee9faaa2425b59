SELECT kind, unit_id, sel, commissioned_on, kw::DOUBLE AS kw, count(*) OVER plant AS group_size,
       min(unit_id) OVER plant AS first_unit_id
FROM units
WHERE trim(sel, ' ') <> '' AND commissioned_on IS NOT NULL AND kw IS NOT NULL
WINDOW plant AS (PARTITION BY kind, sel, commissioned_on, units.kw)
QUALIFY group_size > 1
