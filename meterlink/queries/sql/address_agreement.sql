SELECT meteringcode, crm_customer_id, abn_plz, abn_ort,
       CASE bool_or(c.postcode = units.postcode) WHEN true THEN 'agrees' WHEN false THEN 'differs'
            ELSE 'unknown' END AS postcode_check,
       CASE bool_or(c.town = units.town) WHEN true THEN 'agrees' WHEN false THEN 'differs'
            ELSE 'unknown' END AS town_check
FROM customers AS c JOIN links ON melo = meteringcode JOIN units USING (sel)
GROUP BY customer_row, meteringcode, crm_customer_id, abn_plz, abn_ort
