WITH $trips, $zones,
depths AS (
  SELECT trip_id, zone_file, count(DISTINCT zone_id) AS n_zones FROM boxes JOIN points ON $inside GROUP BY ALL
)
SELECT zone_file, coalesce(n_zones, 0) AS depth, count(*) AS n_trips,
       count(*) / (SELECT count(*) FROM points) AS share
FROM points CROSS JOIN (SELECT DISTINCT zone_file FROM zones) LEFT JOIN depths USING (trip_id, zone_file)
GROUP BY 1, 2
