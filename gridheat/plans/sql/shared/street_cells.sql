$trips,
street_points AS (
  SELECT *, floor(lon / 1e-3)::INTEGER AS x, floor(lat / 1e-3)::INTEGER AS y
  FROM points
  WHERE floor(lon / 1e-3) BETWEEN -74500 AND -73700 AND floor(lat / 1e-3) BETWEEN 40500 AND 40900
),
street_cells AS (SELECT x, y, count(*) AS n_points FROM street_points GROUP BY ALL),
street_pairs AS (
  SELECT a.*, b.x AS nx, b.y AS ny, b.n_points AS neighbor_points
  FROM street_cells AS a, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy), street_cells AS b
  WHERE b.x = a.x + dx AND b.y = a.y + dy
),
street_blocks AS (SELECT x, y, n_points, sum(neighbor_points)::BIGINT AS height FROM street_pairs GROUP BY ALL)
