records AS (SELECT *, pickup_point AS point_text, pickup_time AS time_text FROM trips),
$parsed_records
