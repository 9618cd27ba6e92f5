WITH $trips,
events AS (
  SELECT date_trunc('month', pickup_ts)::DATE AS g, 1 AS weight, $month_grid
  FROM pickups WHERE year(pickup_ts) BETWEEN 2009 AND 2012
),
$scores
SELECT g AS month_start, pos, x, y, z, score FROM ranked WHERE pos <= 50
