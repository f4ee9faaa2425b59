WITH RECURSIVE reach AS (
    SELECT melo AS start, melo FROM meters
    UNION
    SELECT start, there.melo FROM reach JOIN links AS here USING (melo)
    JOIN links AS there ON there.sel = here.sel
),
members AS (
    SELECT start AS melo, min(reach.melo) AS cluster_id, count(*) AS meters
    FROM reach GROUP BY start
),
sites AS (
    SELECT cluster_id, count(DISTINCT sel) AS locations,
           coalesce(sum(kw) FILTER (kind = 'solar'), 0)::DOUBLE AS solar_kw,
           coalesce(sum(kw) FILTER (kind = 'storage'), 0)::DOUBLE AS storage_kw
    FROM (SELECT DISTINCT cluster_id, sel FROM members LEFT JOIN links USING (melo))
    LEFT JOIN units USING (sel)
    GROUP BY cluster_id
)
SELECT melo, cluster_id, meters, locations, solar_kw, storage_kw
FROM members JOIN sites USING (cluster_id)
