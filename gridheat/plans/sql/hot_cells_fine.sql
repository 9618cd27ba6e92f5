WITH $trips,
events AS (
  SELECT 0 AS g, 1 AS weight, lon, lat, $hour_number AS z, 1e-3 AS cell_size, -74500 AS min_x, -73700 AS max_x,
         40500 AS min_y, 40900 AS max_y, 0 AS min_z, 35063 AS max_z, false AS wraps
  FROM pickups
),
$scores
SELECT pos, x, y, z, w AS block_points, score FROM ranked WHERE pos <= 50
