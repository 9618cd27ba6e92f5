WITH $trips, $zones,
units AS (
  SELECT zone_file, rectangle, x1, y1, x2, y2, count(lon) AS n_points
  FROM (SELECT DISTINCT zone_file, rectangle, x1, y1, x2, y2 FROM boxes) LEFT JOIN points ON $inside
  GROUP BY ALL
),
moments AS (
  SELECT zone_file, count(*) AS n, avg(n_points) AS mean, stddev_pop(n_points) AS sd FROM units GROUP BY ALL
),
blocks AS (
  SELECT zone_file, a.rectangle, a.n_points, count(*) AS k, sum(b.n_points) AS w
  FROM units AS a JOIN units AS b USING (zone_file)
  WHERE a.x1 <= b.x2 AND b.x1 <= a.x2 AND a.y1 <= b.y2 AND b.y1 <= a.y2
  GROUP BY ALL
)
SELECT zone_file, rectangle, n_points, k AS n_neighbors, $gi_star AS score
FROM blocks JOIN moments USING (zone_file)
