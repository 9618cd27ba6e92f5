WITH $folded_scores
SELECT x, y, z, n_points FROM cube
