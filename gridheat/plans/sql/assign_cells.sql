WITH $trips
SELECT trip_id, lon, lat, pickup_ts, $cell_x AS x, $cell_y AS y,
       day(pickup_ts)::INTEGER AS z, dayofyear(pickup_ts)::INTEGER AS day_of_year,
       coalesce(x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z IS NOT NULL, false) AS in_grid
FROM parsed
