SELECT nullif(pickup_time, '') AS pickup_time, nullif(pickup_point, '') AS pickup_point FROM trips
