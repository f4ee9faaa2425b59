SELECT meteringcode, crm_customer_id, summary.melo, solar_units, total_solar_kwp, storage_units,
       total_storage_kw, (live.melo IS NOT NULL)::INTEGER AS melo_present_in_mastr,
       (has_sel IS TRUE)::INTEGER AS has_sel_in_mastr,
       (has_san IS TRUE)::INTEGER AS has_san_in_mastr,
       CASE WHEN meteringcode IS NULL THEN 'CUSTOMER_NO_MELO'
            WHEN live.melo IS NULL THEN 'NO_MATCH'
            WHEN has_sel AND has_san AND solar_units + storage_units > 0 THEN 'MATCH'
            WHEN has_sel AND has_san THEN 'MISSING_UNITS'
            ELSE 'INCOMPLETE_MASTR_MAPPING' END AS match_status
FROM crm_customers
LEFT JOIN summary ON summary.melo = meteringcode
LEFT JOIN (SELECT * FROM flags_at WHERE moment = (SELECT max(moment) FROM moments)) AS live
       ON live.melo = meteringcode
