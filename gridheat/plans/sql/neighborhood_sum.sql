WITH $folded_scores
SELECT x, y, z, w AS block_points FROM blocks
