WITH $file_scores,
both_orders AS (
  SELECT g, pos, row_number() OVER (PARTITION BY g ORDER BY w DESC, x DESC, y, z DESC) AS plain_pos FROM ranked
)
SELECT g AS source_file, count(*) FILTER (pos <= 50 AND plain_pos <= 50) AS n_shared,
       count(*) FILTER (pos = plain_pos) AS n_same_pos, n_shared / count(*) AS jaccard
FROM both_orders WHERE pos <= 50 OR plain_pos <= 50 GROUP BY g
