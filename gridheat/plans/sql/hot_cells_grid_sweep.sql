WITH $trips,
events AS (
  SELECT grid_id AS g, 1 AS weight, lon, lat, ($hour_number) // step_hours AS z,
         cell_size, min_x, max_x, min_y, max_y, 0 AS min_z, 35063 // step_hours AS max_z, false AS wraps
  FROM pickups, grid_specs
  WHERE year(pickup_ts) BETWEEN 2009 AND 2012 AND step_hours > 0 AND cell_size > 0 AND isfinite(cell_size)
),
$scores
SELECT g AS grid_id, pos, x, y, z, score FROM ranked WHERE pos <= 50
