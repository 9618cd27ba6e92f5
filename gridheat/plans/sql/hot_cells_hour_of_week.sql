WITH $trips,
events AS (
  SELECT 0 AS g, 1 AS weight, lon, lat, (isodow(pickup_ts) - 1) * 24 + hour(pickup_ts) AS z,
         $city, 0 AS min_z, 167 AS max_z, true AS wraps
  FROM pickups
),
$scores
SELECT pos, x, y, z, score FROM ranked WHERE pos <= 50
