WITH $folded_scores,
members AS MATERIALIZED (
  SELECT x, y, z, x + dx AS nx, y + dy AS ny, z + dz AS nz
  FROM range(-7450, -7369) AS a(x), range(4050, 4091) AS b(y), range(1, 32) AS c(z),
       range(-1, 2) AS i(dx), range(-1, 2) AS j(dy), range(-1, 2) AS k(dz)
  WHERE nx BETWEEN -7450 AND -7370 AND ny BETWEEN 4050 AND 4090 AND nz BETWEEN 1 AND 31
),
all_blocks AS (
  SELECT a.x, a.y, a.z, count(*) AS k, coalesce(sum(n_points), 0) AS w,
         coalesce(max(n_points) FILTER (nx = a.x AND ny = a.y AND nz = a.z), 0) AS n_points
  FROM members AS a LEFT JOIN cube AS b ON b.x = nx AND b.y = ny AND b.z = nz
  GROUP BY ALL
)
SELECT x::INTEGER AS x, y::INTEGER AS y, z::INTEGER AS z, n_points, $gi_star AS score
FROM all_blocks LEFT JOIN moments ON true
