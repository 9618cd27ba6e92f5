WITH $folded_scores
SELECT x, y, z, k AS block_cells FROM blocks
