WITH statuses AS (
    SELECT unnest(['CUSTOMER_NO_MELO', 'NO_MATCH', 'MATCH', 'MISSING_UNITS',
                   'INCOMPLETE_MASTR_MAPPING']) AS match_status
),
counts AS (
    SELECT moment, run_id, match_status, count(melo_present_in_mastr) AS customers
    FROM moments CROSS JOIN statuses LEFT JOIN match_at USING (moment, match_status)
    GROUP BY moment, run_id, match_status
)
SELECT run_id, match_status, customers,
       customers - lag(customers) OVER (PARTITION BY match_status ORDER BY moment) AS change
FROM counts
QUALIFY change IS NOT NULL
