WITH zoned AS (
    SELECT *, trim(abn_plz, white_space) AS postcode,
           unnest([if(regexp_full_match(postcode, '[0-9]{5}'), left(postcode, 2), 'unknown'),
                   'ALL'])
               AS zone
    FROM matches, constants
)
SELECT zone, match_status, count(*) AS customers,
       count(DISTINCT crm_account_id) FILTER (trim(crm_account_id, ' ') <> '') AS accounts,
       count(DISTINCT meteringcode) FILTER (trim(meteringcode, ' ') <> '') AS meter_codes,
       count(*) / sum(count(*)) OVER (PARTITION BY zone) AS share
FROM zoned GROUP BY zone, match_status
