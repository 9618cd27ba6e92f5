WITH $folded_scores
SELECT pos, x, y, z, score FROM ranked WHERE pos <= 50
