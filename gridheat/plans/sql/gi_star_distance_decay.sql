WITH $folded_scores,
members AS MATERIALIZED (
  SELECT x, y, z, x + dx AS nx, y + dy AS ny, z + dz AS nz, pow(0.5, greatest(abs(dx), abs(dy), abs(dz))) AS weight
  FROM cube, range(-2, 3) AS i(dx), range(-2, 3) AS j(dy), range(-2, 3) AS k(dz)
  WHERE nx BETWEEN min_x AND max_x AND ny BETWEEN min_y AND max_y AND nz BETWEEN min_z AND max_z
),
weighted AS (
  SELECT m.x, m.y, m.z, sum(weight * n_points) AS w, sum(weight) AS a, sum(weight * weight) AS b
  FROM members AS m LEFT JOIN cube AS c ON c.x = nx AND c.y = ny AND c.z = nz
  GROUP BY ALL
)
SELECT x, y, z, w AS weighted_points,
       coalesce((w - mean * a) / nullif(sd * sqrt((n * b - a * a) / (n - 1)), 0), 0) AS score
FROM weighted, moments
