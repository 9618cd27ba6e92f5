WITH $folded_scores
SELECT pos, x, y, z FROM ranked WHERE pos <= 50
