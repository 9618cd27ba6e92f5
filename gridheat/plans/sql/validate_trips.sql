WITH $trips,
placed AS (
  SELECT *, floor(lon / 1e-2) BETWEEN -7450 AND -7370 AND floor(lat / 1e-2) BETWEEN 4050 AND 4090 AS in_city
  FROM parsed
)
SELECT source_file, count(*) AS n_rows, count(*) - count(DISTINCT trip_id) AS n_repeats,
       count(*) - count(lon) AS bad_points, count(*) - count(pickup_ts) AS bad_times,
       count(*) FILTER (lon = 0 AND lat = 0) AS at_zero, count(*) FILTER (NOT in_city) AS off_grid,
       count(DISTINCT date_trunc('month', pickup_ts)) AS n_months,
       min(trip_id) FILTER (lon IS NULL OR pickup_ts IS NULL) AS first_bad_trip,
       count(pickup_ts) FILTER (in_city) / count(*) AS usable_share
FROM placed GROUP BY source_file
