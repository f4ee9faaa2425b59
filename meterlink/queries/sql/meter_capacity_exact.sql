WITH exact AS (
    SELECT melo, coalesce(sum(kw) FILTER (kind = 'solar'), 0) AS solar,
           coalesce(sum(kw) FILTER (kind = 'storage'), 0) AS storage,
           count(unit_id) - count(kw) AS unreadable_units
    FROM (SELECT DISTINCT melo, coalesce(sel, '') AS sel FROM points) LEFT JOIN units USING (sel)
    GROUP BY melo
)
SELECT melo, solar::DOUBLE AS solar_kw, storage::DOUBLE AS storage_kw, unreadable_units,
       (total_solar_kwp::DECIMAL(38, 3) - solar)::DOUBLE AS solar_excess_kw,
       (total_storage_kw::DECIMAL(38, 3) - storage)::DOUBLE AS storage_excess_kw
FROM exact JOIN summary USING (melo)
