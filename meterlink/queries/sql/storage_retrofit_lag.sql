WITH dated AS (SELECT * FROM units WHERE trim(sel, ' ') <> '' AND commissioned_on IS NOT NULL)
SELECT DISTINCT ON (storage_unit_id) battery.unit_id AS storage_unit_id, battery.sel,
       battery.commissioned_on AS storage_date, solar.unit_id AS solar_unit_id,
       solar.commissioned_on AS solar_date, (storage_date - solar_date)::INTEGER AS lag_days
FROM (SELECT * FROM dated WHERE kind = 'storage') AS battery
LEFT JOIN (SELECT * FROM dated WHERE kind = 'solar') AS solar
       ON solar.sel = battery.sel AND solar.commissioned_on <= battery.commissioned_on
ORDER BY solar_date DESC, solar_unit_id DESC
