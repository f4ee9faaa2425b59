WITH placed AS (
    SELECT kind, kw, if(regexp_full_match(fields[3], '[0-9]{5}'), fields[3], NULL) AS five_digits,
           sel IN (SELECT sel FROM links JOIN codes ON melo = meteringcode) AS at_customer,
           unnest(['postcode', 'zone', 'total']) AS level,
           coalesce(unnest([five_digits, left(five_digits, 2), 'ALL']), 'unknown') AS area
    FROM units
)
SELECT kind, level, area, count(*) AS units, coalesce(sum(placed.kw), 0)::DOUBLE AS kw,
       count(*) FILTER (at_customer) AS customer_units,
       coalesce(sum(placed.kw) FILTER (at_customer), 0)::DOUBLE AS customer_kw
FROM placed GROUP BY kind, level, area
