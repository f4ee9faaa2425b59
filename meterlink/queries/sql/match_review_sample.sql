SELECT match_status,
       (row_number() OVER (
           PARTITION BY match_status
           ORDER BY sha256(concat(meteringcode, chr(31), crm_customer_id)),
                    meteringcode NULLS FIRST, crm_customer_id NULLS FIRST))::INTEGER AS sample_rank,
       meteringcode, crm_customer_id, count(*) OVER (PARTITION BY match_status) AS population,
       population / least(population, 100) AS weight
FROM (SELECT DISTINCT match_status, meteringcode, crm_customer_id FROM matches)
QUALIFY sample_rank <= 100
