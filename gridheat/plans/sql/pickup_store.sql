WITH $trips
SELECT date_trunc('month', pickup_ts)::DATE AS month_start, count(*) AS n_points,
       count(DISTINCT source_file) AS n_files, min(lon) AS min_lon, max(lon) AS max_lon,
       min(lat) AS min_lat, max(lat) AS max_lat, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM pickups GROUP BY ALL
