WITH nearest AS (
    SELECT * FROM (SELECT meteringcode, melo, 0 AS distance FROM normal_pairs
                   UNION ALL SELECT * FROM near_pairs)
    QUALIFY distance = min(distance) OVER (PARTITION BY meteringcode)
),
proposals AS (
    SELECT meteringcode, customers,
           coalesce(['same_code', 'one_edit', 'two_edits'][min(distance) + 1], 'none') AS evidence,
           count(melo) AS candidates, if(count(melo) = 1, min(melo), NULL) AS melo
    FROM unmatched_codes LEFT JOIN nearest USING (meteringcode)
    GROUP BY meteringcode, customers
)
SELECT proposals.*,
       CASE WHEN NOT (has_sel AND has_san) THEN 'INCOMPLETE_MASTR_MAPPING'
            WHEN solar_units + storage_units > 0 THEN 'MATCH'
            WHEN solar_units + storage_units = 0 THEN 'MISSING_UNITS' END AS new_status
FROM proposals
LEFT JOIN summary ON summary.melo = proposals.melo
LEFT JOIN flags_at ON flags_at.melo = proposals.melo AND moment = 0
