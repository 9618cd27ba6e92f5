WITH $trips, $zones
SELECT zone_id, count(*) AS n_points, count(DISTINCT (lon + 0, lat + 0)) AS est_positions
FROM boxes JOIN points ON $inside
GROUP BY zone_id
