WITH $street_cells,
windows AS (
  SELECT source_file, (x - dx)::INTEGER AS x0, (y - dy)::INTEGER AS y0, count(*) AS n_points
  FROM street_points, range(10) AS a(dx), range(10) AS b(dy)
  WHERE x0 BETWEEN -74500 AND -73709 AND y0 BETWEEN 40500 AND 40891
  GROUP BY ALL
)
SELECT source_file, x0, y0, n_points, n_points / total AS share
FROM windows JOIN (SELECT source_file, count(*) AS total FROM street_points GROUP BY ALL) USING (source_file)
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY n_points DESC, x0 DESC, y0) = 1
