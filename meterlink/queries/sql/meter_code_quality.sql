WITH both_sides AS (
    SELECT 'crm' AS side, meteringcode AS code, code IN (SELECT melo FROM meters) AS is_matched
    FROM crm_customers
    UNION ALL
    SELECT 'registry', melo, melo IN (SELECT meteringcode FROM codes) FROM points
)
SELECT side,
       CASE WHEN code IS NULL THEN 'null' WHEN trim(code, ' ') = '' THEN 'blank'
            WHEN regexp_full_match(code, 'DE[0-9]{11}[0-9A-Z]{20}') THEN 'standard'
            WHEN contains(code, '|') THEN 'joined'
            WHEN regexp_full_match(upper(regexp_replace(code, '[^a-zA-Z0-9]', '', 'g')),
                                   'DE[0-9]{11}[0-9A-Z]{20}') THEN 'repairable'
            ELSE 'other' END AS shape,
       count(*) AS row_count, count(DISTINCT code) AS distinct_codes,
       count(*) FILTER (is_matched) AS matched_rows
FROM both_sides GROUP BY side, shape
