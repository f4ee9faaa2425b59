SELECT meteringcode, crm_customer_id, abn_plz, abn_ort, count(DISTINCT free.sel) AS candidates,
       if(candidates = 1, min(free.sel), NULL) AS sel
FROM (SELECT * FROM customers ANTI JOIN meters ON melo = meteringcode)
LEFT JOIN (SELECT * FROM units ANTI JOIN links USING (sel) WHERE trim(sel, ' ') <> '') AS free
    USING (postcode, town)
GROUP BY customer_row, meteringcode, crm_customer_id, abn_plz, abn_ort
