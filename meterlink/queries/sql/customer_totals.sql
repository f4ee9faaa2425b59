SELECT meteringcode, crm_customer_id, crm_account_id, gcid, abn_nr, abn_plz, abn_ort, abn_strasse,
       abn_hausnr, solar_units, total_solar_kwp, storage_units, total_storage_kw, match_status
FROM matches
