WITH $zones,
records AS (
  SELECT trip_id, true AS is_start, pickup_point AS point_text, pickup_time AS time_text FROM trips
  UNION
  SELECT trip_id, false, dropoff_point, dropoff_time FROM trips
),
$parsed_records,
ends AS (
  SELECT trip_id, is_start, first(zone_id ORDER BY area, zone_id) AS zone_id
  FROM boxes JOIN points ON $inside
  GROUP BY ALL
)
SELECT a.zone_id AS from_zone, b.zone_id AS to_zone, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY a.zone_id) AS share
FROM trips JOIN ends AS a USING (trip_id) JOIN ends AS b USING (trip_id)
WHERE a.is_start AND NOT b.is_start
GROUP BY a.zone_id, b.zone_id
