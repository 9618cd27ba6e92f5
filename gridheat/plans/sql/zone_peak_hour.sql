WITH $trips, $zones,
windows AS (
  SELECT zone_id, pickup_ts AS window_start, count(*) OVER next_hour AS peak_points,
         count(*) OVER (PARTITION BY zone_id) AS n_points
  FROM boxes JOIN pickups ON $inside
  WINDOW next_hour AS (
    PARTITION BY zone_id ORDER BY pickup_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING
  )
)
SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY peak_points DESC, window_start) = 1
