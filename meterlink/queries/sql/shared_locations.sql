WITH shared AS (
    SELECT sel, count(*) AS connections, list_sort(list(DISTINCT melo)) AS meters FROM points
    WHERE trim(sel, ' ') <> '' AND trim(melo, ' ') <> '' GROUP BY sel HAVING connections >= 2
)
SELECT sel, connections, meters,
       coalesce(sum(kw) FILTER (kind = 'solar'), 0)::DOUBLE AS solar_kw,
       coalesce(sum(kw) FILTER (kind = 'storage'), 0)::DOUBLE AS storage_kw,
       (coalesce(sum(kw), 0) * (connections - 1))::DOUBLE AS excess_kw
FROM shared LEFT JOIN units USING (sel)
GROUP BY sel, connections, meters
