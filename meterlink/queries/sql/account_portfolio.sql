WITH accounts AS (
    SELECT crm_account_id, count(*) AS customer_rows, count(DISTINCT melo) AS meters
    FROM crm_customers LEFT JOIN meters ON melo = meteringcode
    WHERE trim(crm_account_id, ' ') <> '' GROUP BY crm_account_id
),
sites AS (SELECT DISTINCT crm_account_id, sel FROM crm_customers JOIN links ON melo = meteringcode)
SELECT crm_account_id, customer_rows, meters, count(DISTINCT sel) AS locations,
       count(*) FILTER (kind = 'solar') AS solar_units,
       coalesce(sum(kw) FILTER (kind = 'solar'), 0)::DOUBLE AS solar_kw,
       count(*) FILTER (kind = 'storage') AS storage_units,
       coalesce(sum(kw) FILTER (kind = 'storage'), 0)::DOUBLE AS storage_kw
FROM accounts LEFT JOIN sites USING (crm_account_id) LEFT JOIN units USING (sel)
GROUP BY crm_account_id, customer_rows, meters
