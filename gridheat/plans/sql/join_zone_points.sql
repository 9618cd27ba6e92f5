WITH $trips, $zones
SELECT zone_id, trip_id, translate(pickup_point, '()', '') AS point FROM boxes JOIN points ON $inside
