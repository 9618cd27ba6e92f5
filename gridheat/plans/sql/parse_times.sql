WITH $trips
SELECT trip_id, pickup_ts FROM parsed WHERE pickup_ts IS NOT NULL
