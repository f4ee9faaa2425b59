WITH RECURSIVE ids AS (
    SELECT crm_customer_id AS id, gcid, bool_or(match_status = 'MATCH') AS has_match
    FROM matches WHERE trim(crm_customer_id, ' ') <> '' GROUP BY id, gcid
),
reach AS (
    SELECT id AS start, id FROM ids
    UNION
    SELECT start, there.id FROM reach JOIN ids AS here USING (id)
    JOIN ids AS there ON there.gcid = here.gcid AND trim(here.gcid, ' ') <> ''
)
SELECT start AS crm_customer_id, min(id) AS group_id, count(DISTINCT id) AS group_size,
       bool_or(has_match) AS group_has_match
FROM reach JOIN ids USING (id) GROUP BY start
