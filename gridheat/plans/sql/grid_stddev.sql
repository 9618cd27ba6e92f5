WITH $folded_scores
SELECT coalesce(max(sd), 0) AS sd FROM moments
