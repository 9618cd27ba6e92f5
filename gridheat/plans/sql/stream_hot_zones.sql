WITH $trips, $zones
SELECT rectangle, count(*) AS no_of_points, max(received_at) AS last_received
FROM boxes JOIN points ON $inside
GROUP BY rectangle
