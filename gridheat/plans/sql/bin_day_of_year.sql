WITH $trips
SELECT trip_id, dayofyear(pickup_ts)::INTEGER AS z FROM parsed WHERE pickup_ts IS NOT NULL
