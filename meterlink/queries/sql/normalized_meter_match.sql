SELECT *, count(*) OVER (PARTITION BY meteringcode) AS candidates FROM normal_pairs
