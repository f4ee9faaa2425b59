WITH per_code AS (
    SELECT meteringcode, arg_min(match_status, moment) AS old_status,
           arg_max(match_status, moment) AS new_status,
           arg_min(coalesce(solar_units + storage_units, 0), moment) AS old_units,
           arg_max(coalesce(solar_units + storage_units, 0), moment) AS new_units
    FROM match_at GROUP BY meteringcode
)
SELECT meteringcode, crm_customer_id, crm_account_id, old_status, new_status, old_units, new_units
FROM crm_customers JOIN per_code USING (meteringcode)
WHERE old_status <> new_status
