WITH $trips,
kept AS (
  SELECT floor(lon / 1e-4) + 745000 AS i, floor(lat / 1e-4) - 405000 AS j, row_number() OVER () AS id
  FROM points WHERE i BETWEEN 0 AND 8191 AND j BETWEEN 0 AND 8191
),
squares AS (
  SELECT id, (2 ** level)::INTEGER AS side, (i - i % side)::INTEGER AS u, (j - j % side)::INTEGER AS v,
         count(*) OVER (PARTITION BY side, u, v) AS n_points
  FROM kept, range(14) AS levels(level)
)
SELECT DISTINCT u, v, side, n_points
FROM squares WHERE side = 1 OR n_points <= 10 OR n_points <= (SELECT count(*) / 1000 FROM kept)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY side DESC) = 1
