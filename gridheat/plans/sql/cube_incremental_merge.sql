WITH $city_pickups
SELECT x, y, pickup_date, count(*) AS n_points FROM city_pickups GROUP BY ALL
