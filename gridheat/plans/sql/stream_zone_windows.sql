WITH $trips, $zones
SELECT zone_id, date_trunc('day', pickup_ts)::TIMESTAMP + to_hours(6 * (hour(pickup_ts) // 6 - back)) AS window_start,
       count(*) AS n_points
FROM boxes JOIN pickups ON $inside CROSS JOIN range(4) AS slides(back)
WHERE received_at BETWEEN pickup_ts AND pickup_ts + INTERVAL 6 HOURS
GROUP BY ALL
