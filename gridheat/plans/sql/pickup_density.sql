WITH $street_cells,
shares AS (
  SELECT x + dx AS i, y + dy AS j, n_points, dx * dx + dy * dy AS s
  FROM street_cells, range(-5, 6) AS a(dx), range(-5, 6) AS b(dy)
)
SELECT i::INTEGER AS x, j::INTEGER AS y, max(if(s = 0, n_points, 0)) AS n_points,
       sum(n_points * (1 - s / 25) ** 2) AS density
FROM shares WHERE s < 25 AND i BETWEEN -74500 AND -73700 AND j BETWEEN 40500 AND 40900 GROUP BY ALL
