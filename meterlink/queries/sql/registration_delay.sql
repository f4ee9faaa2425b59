SELECT kind, year(commissioned_on)::INTEGER AS commissioning_year, count(*) AS units,
       count(*) FILTER (delay < 0) AS early_units, count(*) FILTER (delay > 30) AS late_units,
       avg(delay) AS mean_days,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100]::INTEGER AS median_days,
       list(delay ORDER BY delay)[(count(*) * 90 + 99) // 100]::INTEGER AS p90_days
FROM (SELECT *, registered_on - commissioned_on AS delay FROM units)
WHERE delay IS NOT NULL
GROUP BY kind, commissioning_year
