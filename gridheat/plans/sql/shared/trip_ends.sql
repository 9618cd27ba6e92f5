numbered AS MATERIALIZED (SELECT row_number() OVER () AS trip, * FROM trips),
records AS (
  SELECT trip, false AS is_dropoff, pickup_point AS point_text, pickup_time AS time_text FROM numbered
  UNION ALL
  SELECT trip, true, dropoff_point, dropoff_time FROM numbered
),
$parsed_records,
trip_ends AS MATERIALIZED (
  SELECT trip, is_dropoff, pickup_ts AS ts, floor(lon / 1e-2)::INTEGER AS x, floor(lat / 1e-2)::INTEGER AS y
  FROM points
  WHERE floor(lon / 1e-2) BETWEEN -7450 AND -7370 AND floor(lat / 1e-2) BETWEEN 4050 AND 4090
)
