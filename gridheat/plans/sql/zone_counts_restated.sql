WITH $restated, $zones,
records AS (
  SELECT trip_id, false AS is_new, pickup_point AS point_text, pickup_time AS time_text FROM originals
  UNION ALL
  SELECT trip_id, true, pickup_point, pickup_time FROM restated
),
$parsed_records,
members AS (
  SELECT zone_id, trip_id, bool_or(NOT is_new) AS was_in, bool_or(is_new) AS is_in
  FROM boxes JOIN points ON $inside
  GROUP BY ALL
)
SELECT zone_id, count(*) FILTER (was_in) AS points_before, count(*) FILTER (is_in AND NOT was_in) AS gained,
       count(*) FILTER (was_in AND NOT is_in) AS lost, count(*) FILTER (is_in) AS points_after
FROM zones LEFT JOIN members USING (zone_id)
GROUP BY zone_id
