WITH records AS (
  SELECT trip_id, true AS is_start, pickup_point AS point_text, pickup_time AS time_text FROM trips
  UNION ALL
  SELECT DISTINCT trip_id, false, dropoff_point, dropoff_time FROM trips
),
$parsed_records,
ends AS (SELECT *, $cell_x AS x, $cell_y AS y, day(pickup_ts)::INTEGER AS z FROM parsed)
SELECT trip_id, translate(a.point_text, '()', '') AS point,
       a.lon BETWEEN -73.99e0 AND -73.96e0 AND a.lat BETWEEN 40.73e0 AND 40.76e0 AS downtown, a.x, a.y, a.z,
       abs(a.x::BIGINT - b.x) <= 1 AND abs(a.y::BIGINT - b.y) <= 1 AND abs(a.z - b.z) <= 1 AS ends_nearby,
       CASE WHEN a.x BETWEEN -7450 AND -7370 AND a.y BETWEEN 4050 AND 4090 AND a.z IS NOT NULL
            THEN if(a.x IN (-7450, -7370), 2, 3) * if(a.y IN (4050, 4090), 2, 3) * if(a.z IN (1, 31), 2, 3)
            ELSE 0 END AS block_cells,
       CASE WHEN block_cells > 0 THEN sqrt((102951 - block_cells) / block_cells) ELSE 0 END AS lone_score
FROM ends AS a JOIN ends AS b USING (trip_id)
WHERE a.is_start AND NOT b.is_start
