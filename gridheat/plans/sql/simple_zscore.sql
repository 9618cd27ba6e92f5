WITH $folded_scores
SELECT x, y, z, coalesce((w - mean) / nullif(sd, 0), 0) AS score FROM scored
