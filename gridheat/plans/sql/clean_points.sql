SELECT trip_id, translate(pickup_point, '()', '') AS point FROM trips
