WITH $trips
SELECT trip_id, lon, lat, pickup_time
FROM points WHERE lon BETWEEN -73.99e0 AND -73.96e0 AND lat BETWEEN 40.73e0 AND 40.76e0
