WITH $city_pickups,
kept AS (SELECT DISTINCT trip_id, lon, lat, epoch(pickup_ts) AS t FROM city_pickups)
SELECT a.trip_id, count(*) AS n_companions
FROM kept AS a JOIN kept AS b ON b.t BETWEEN a.t - 300 AND a.t + 300
WHERE a.trip_id <> b.trip_id AND abs(a.lon - b.lon) <= 1e-3 AND abs(a.lat - b.lat) <= 1e-3
GROUP BY a.trip_id
