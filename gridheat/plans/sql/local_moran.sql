WITH $folded_scores
SELECT x, y, z, n_points, (w - n_points) / (k - 1) AS neighbor_mean,
       coalesce((n_points - mean) * (neighbor_mean - mean) / nullif(sd * sd, 0), 0) AS local_i,
       if(n_points > mean, 'H', 'L') || if(neighbor_mean > mean, 'H', 'L') AS quadrant
FROM scored
