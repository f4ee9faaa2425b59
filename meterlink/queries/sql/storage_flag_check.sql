SELECT lokation_mastr_nummer AS sel, count(*) AS solar_units,
       count(*) FILTER (speicheramgleichenort = '1') AS flagged_yes,
       count(*) FILTER (speicheramgleichenort = '0') AS flagged_no,
       coalesce(batteries, 0) AS storage_units,
       CASE WHEN flagged_yes = 0 AND flagged_no = 0 THEN 'not_stated'
            WHEN flagged_yes > 0 AND batteries IS NULL THEN 'storage_missing'
            WHEN flagged_yes = 0 AND batteries > 0 THEN 'flag_missing'
            ELSE 'consistent' END AS verdict
FROM cur_solar_units
LEFT JOIN (SELECT lokation_mastr_nummer, count(*) AS batteries FROM cur_storage_units GROUP BY ALL)
    USING (lokation_mastr_nummer)
WHERE trim(lokation_mastr_nummer, ' ') <> ''
GROUP BY lokation_mastr_nummer, batteries
