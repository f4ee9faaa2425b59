SELECT meteringcode, crm_customer_id, crm_account_id, solar_units, total_solar_kwp, storage_units,
       total_storage_kw, match_status
FROM matches
