WITH $city_pickups,
arrivals AS (
  SELECT *, row_number() OVER (ORDER BY received_at, trip_id) AS moment,
         row_number() OVER (PARTITION BY x, y, pickup_date ORDER BY received_at, trip_id) AS n_points
  FROM (SELECT DISTINCT x, y, pickup_date, trip_id, received_at FROM city_pickups)
)
SELECT a.x, a.y, a.pickup_date, a.trip_id, a.received_at, a.n_points, coalesce(b.n_points, 0) AS baseline
FROM arrivals AS a ASOF LEFT JOIN arrivals AS b
  ON b.x = a.x AND b.y = a.y AND b.pickup_date = a.pickup_date - 7 AND a.moment >= b.moment
WHERE a.n_points >= 5 AND a.n_points >= 2 * baseline
QUALIFY row_number() OVER (PARTITION BY a.x, a.y, a.pickup_date ORDER BY a.moment) = 1
