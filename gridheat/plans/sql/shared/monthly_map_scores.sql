$trips,
events AS (
  SELECT date_trunc('month', pickup_ts)::DATE AS g, 1 AS weight, lon, lat, 0 AS z,
         $city, 0 AS min_z, 0 AS max_z, false AS wraps
  FROM pickups WHERE year(pickup_ts) BETWEEN 2009 AND 2012
),
$scores
