WITH $trips, $zones,
tagged AS (
  SELECT trip_id, first(zone_id ORDER BY area, zone_id) AS zone_id, count(DISTINCT zone_id) AS n_zones
  FROM boxes JOIN points ON $inside
  GROUP BY trip_id
)
SELECT trip_id, zone_id, coalesce(n_zones, 0) AS n_zones FROM trips LEFT JOIN tagged USING (trip_id)
