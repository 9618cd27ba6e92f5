WITH $folded_scores
SELECT pos, x, y, z, w AS block_points, k AS block_cells, score FROM ranked WHERE pos <= 50
