WITH $restated
SELECT trip_id, pickup_time, pickup_point, origin FROM restated
