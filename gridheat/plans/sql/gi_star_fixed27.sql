WITH $folded_scores
SELECT x, y, z, $gi_star AS score FROM (SELECT * REPLACE (27 AS k) FROM scored)
