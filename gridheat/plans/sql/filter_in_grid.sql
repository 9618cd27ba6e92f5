WITH $city_pickups
SELECT trip_id, x, y, day(pickup_ts)::INTEGER AS z FROM city_pickups
