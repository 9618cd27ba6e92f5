WITH $folded_scores
SELECT x, y, z, score FROM scored
