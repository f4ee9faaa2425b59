WITH compared AS (
    SELECT *, (solar_units, total_solar_kwp, storage_units, total_storage_kw, sel_list, san_list,
               solar_names, storage_names, raw_solar_list, raw_storage_list) AS facts
    FROM summary_at
)
SELECT melo,
       CASE WHEN old.moment IS NULL THEN 'added' WHEN new.moment IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       new.solar_units, new.total_solar_kwp, new.storage_units, new.total_storage_kw,
       coalesce(new.total_solar_kwp, 0) - coalesce(old.total_solar_kwp, 0) AS solar_kwp_change,
       coalesce(new.total_storage_kw, 0) - coalesce(old.total_storage_kw, 0) AS storage_kw_change
FROM (SELECT * FROM compared WHERE moment = 0) AS old
FULL JOIN (SELECT * FROM compared WHERE moment = (SELECT max(moment) FROM moments)) AS new
    USING (melo)
WHERE old.facts IS DISTINCT FROM new.facts
