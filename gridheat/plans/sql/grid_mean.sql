WITH $folded_scores
SELECT coalesce(max(mean), 0) AS mean FROM moments
