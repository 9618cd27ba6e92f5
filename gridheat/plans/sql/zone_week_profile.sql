WITH $trips, $zones,
timed AS (
  SELECT lon, lat, isodow(pickup_ts)::INTEGER AS day_of_week, hour(pickup_ts)::INTEGER AS hour_of_day,
         count(*) OVER (PARTITION BY day_of_week, hour_of_day) / count(*) OVER () AS overall_share
  FROM pickups
)
SELECT zone_id, day_of_week, hour_of_day, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share, share / overall_share AS lift
FROM boxes JOIN timed ON $inside
GROUP BY zone_id, day_of_week, hour_of_day, overall_share
