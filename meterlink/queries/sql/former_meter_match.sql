WITH final AS (
    SELECT record_key AS san, fields[3] AS current_melo, fields[2] AS current_sel
    FROM merged WHERE dataset = 'netzanschlusspunkte'
),
ever_held AS (
    SELECT record_key AS san, fields[3] AS meteringcode, run_id
    FROM winners WHERE dataset = 'netzanschlusspunkte'
    UNION ALL
    SELECT san, melo, NULL FROM points
)
SELECT meteringcode, san, current_melo, current_sel, max(run_id) AS last_run_id, customers
FROM (SELECT * FROM codes ANTI JOIN final ON current_melo = meteringcode)
JOIN ever_held USING (meteringcode) JOIN final USING (san)
GROUP BY ALL
