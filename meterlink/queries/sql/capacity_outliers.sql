WITH compared AS (
    SELECT kind, unit_id, year(commissioned_on)::INTEGER AS commissioning_year, kw AS power,
           count(*) OVER peer_group AS peers, median(kw::DECIMAL(30, 4)) OVER peer_group AS middle
    FROM units WHERE kw > 0 AND commissioned_on IS NOT NULL
    WINDOW peer_group AS (PARTITION BY kind, year(commissioned_on))
)
SELECT kind, unit_id, commissioning_year, power::DOUBLE AS kw, peers, middle::DOUBLE AS median_kw,
       kw / median_kw AS ratio, if(power > middle, 'high', 'low') AS direction
FROM compared WHERE power >= 100 * middle OR 100 * power <= middle
