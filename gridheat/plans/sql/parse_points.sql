WITH $trips
SELECT trip_id, lon, lat FROM points
