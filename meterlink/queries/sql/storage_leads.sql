WITH prospects AS (
    SELECT melo AS meteringcode, sum(kw) AS power FROM links JOIN units USING (sel)
    GROUP BY melo HAVING bool_and(kind = 'solar') AND power > 0
)
SELECT postcode,
       (row_number() OVER (PARTITION BY postcode ORDER BY power DESC, meteringcode))::INTEGER
           AS lead_rank,
       meteringcode, power::DOUBLE AS solar_kw,
       list_sort(list_distinct(list(crm_customer_id))) AS customer_ids
FROM customers JOIN prospects USING (meteringcode)
WHERE regexp_full_match(postcode, '[0-9]{5}')
GROUP BY postcode, meteringcode, power
QUALIFY lead_rank <= 10
