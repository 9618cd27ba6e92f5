WITH $calendar_scores
SELECT DATE '2009-01-01' + z AS pickup_date,
       row_number() OVER (PARTITION BY z ORDER BY score DESC, x DESC, y) AS pos, x, y, n_points, score
FROM scored QUALIFY pos <= 5
