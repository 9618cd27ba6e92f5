lon, lat, day(pickup_ts) AS z, $city, 1 AS min_z, 31 AS max_z, false AS wraps
