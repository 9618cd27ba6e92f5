$trips,
events AS (
  SELECT 0 AS g, 1 AS weight, lon, lat, pickup_ts::DATE - DATE '2009-01-01' AS z,
         $city, 0 AS min_z, 1460 AS max_z, false AS wraps
  FROM pickups
),
$scores
