WITH RECURSIVE
equipped AS (SELECT DISTINCT melo FROM links SEMI JOIN units USING (sel)),
nearest(melo, hops, nearest_melo) USING KEY (melo) AS (
    SELECT melo, 0, melo FROM equipped
    UNION ALL
    SELECT there.melo, min(hops) + 1, min(nearest_melo)
    FROM nearest JOIN links AS here USING (melo) JOIN links AS there ON there.sel = here.sel
    WHERE there.melo NOT IN (SELECT melo FROM recurring.nearest)
    GROUP BY there.melo
)
SELECT melo, hops, nearest_melo
FROM (SELECT melo FROM links EXCEPT SELECT melo FROM equipped) LEFT JOIN nearest USING (melo)
