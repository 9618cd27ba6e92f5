WITH $trips
SELECT lon + 0 AS lon, lat + 0 AS lat, count(*) AS est_points
FROM points GROUP BY ALL HAVING count(*) >= (SELECT count(*) / 2000 FROM points)
