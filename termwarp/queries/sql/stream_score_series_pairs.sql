SELECT id, x.n_points AS n_a, y.n_points AS n_b, distance
FROM score_series_pairs JOIN parse_series x USING (id) JOIN parse_series y USING (id)
WHERE x.side = 'a' AND y.side = 'b' AND distance IS NOT NULL
