WITH records AS (SELECT passengers, dropoff_point AS point_text, dropoff_time AS time_text FROM trips),
$parsed_records,
events AS (
  SELECT 0 AS g, TRY_CAST(passengers AS INTEGER) AS weight, $month_grid
  FROM pickups WHERE regexp_full_match(passengers, ' *[0-9]+ *') AND weight BETWEEN 1 AND 9
),
$scores
SELECT pos, x, y, z, n_points AS n_passengers, score FROM ranked WHERE pos <= 50
