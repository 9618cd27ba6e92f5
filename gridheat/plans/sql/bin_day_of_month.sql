WITH $trips
SELECT trip_id, day(pickup_ts)::INTEGER AS z FROM parsed WHERE pickup_ts IS NOT NULL
