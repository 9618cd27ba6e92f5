WITH $trips,
events AS (
  SELECT 0 AS g, 1 AS weight, lon, lat, dayofyear(pickup_ts) AS z, $city, 1 AS min_z, 366 AS max_z, false AS wraps
  FROM pickups
),
$scores
SELECT pos, x, y, z, score FROM ranked WHERE pos <= 50
