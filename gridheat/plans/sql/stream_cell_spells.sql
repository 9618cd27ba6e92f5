WITH $city_pickups,
gaps AS (
  SELECT x, y, pickup_ts,
         epoch(pickup_ts) - epoch(lag(pickup_ts) OVER (PARTITION BY x, y ORDER BY pickup_ts)) AS gap
  FROM city_pickups
),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY x, y ORDER BY pickup_ts) AS spell FROM gaps)
SELECT x, y, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup, count(*) AS n_points
FROM numbered GROUP BY x, y, spell HAVING count(*) >= 3
