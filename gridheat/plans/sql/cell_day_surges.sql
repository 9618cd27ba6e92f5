WITH $city_pickups,
days AS (SELECT x, y, pickup_date, count(*) AS n_points FROM study_pickups GROUP BY ALL),
compared AS (
  SELECT a.*, coalesce(sum(b.n_points), 0) / 8 AS expected
  FROM days AS a CROSS JOIN range(1, 9) AS weeks(back)
  LEFT JOIN days AS b ON b.x = a.x AND b.y = a.y AND b.pickup_date = a.pickup_date - (7 * back)::INTEGER
  GROUP BY ALL
)
SELECT *, (n_points - expected) / sqrt(expected + 1) AS excess
FROM compared WHERE pickup_date >= DATE '2009-02-26' AND excess >= 3
