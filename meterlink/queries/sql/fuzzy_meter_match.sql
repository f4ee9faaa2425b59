SELECT *, count(*) OVER (PARTITION BY meteringcode ORDER BY distance) = 1 AS is_best FROM near_pairs
