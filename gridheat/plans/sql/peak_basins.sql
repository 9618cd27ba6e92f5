WITH RECURSIVE $street_cells,
steps AS MATERIALIZED (
  SELECT p.x, p.y, p.n_points, nx, ny, b.height
  FROM street_pairs AS p JOIN street_blocks AS b ON b.x = nx AND b.y = ny
  QUALIFY row_number() OVER (PARTITION BY p.x, p.y ORDER BY b.height DESC, nx DESC, ny) = 1
),
basins AS (
  SELECT x AS peak_x, y AS peak_y, height, x, y, n_points FROM steps WHERE x = nx AND y = ny
  UNION ALL
  SELECT peak_x, peak_y, b.height, s.x, s.y, s.n_points
  FROM basins AS b JOIN steps AS s ON nx = b.x AND ny = b.y AND (s.x <> nx OR s.y <> ny)
)
SELECT peak_x AS x, peak_y AS y, height, count(*) AS n_cells, sum(n_points)::BIGINT AS n_points
FROM basins GROUP BY peak_x, peak_y, height
