WITH $folded_scores
SELECT pos, x, y, z, n_points, w AS block_points, k AS block_cells, score FROM ranked
