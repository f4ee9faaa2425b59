WITH months AS (
    SELECT kind, date_trunc('month', commissioned_on)::DATE AS month_start, count(*) AS units,
           coalesce(sum(kw), 0) AS power
    FROM units WHERE commissioned_on IS NOT NULL GROUP BY kind, month_start
)
SELECT kind, this.month_start, this.units, this.power::DOUBLE AS added_kw,
       sum(past.power)::DOUBLE AS cumulative_kw,
       (sum(past.power)
           FILTER (date_diff('month', past.month_start, this.month_start) < 12))::DOUBLE
           AS trailing_year_kw
FROM months AS this JOIN months AS past USING (kind)
WHERE past.month_start <= this.month_start
GROUP BY kind, this.month_start, this.units, this.power
