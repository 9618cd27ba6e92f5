$trips,
city_pickups AS (
  SELECT *, floor(lon / 1e-2)::INTEGER AS x, floor(lat / 1e-2)::INTEGER AS y,
         pickup_ts::DATE AS pickup_date, date_trunc('month', pickup_ts)::DATE AS month_start
  FROM pickups
  WHERE floor(lon / 1e-2) BETWEEN -7450 AND -7370 AND floor(lat / 1e-2) BETWEEN 4050 AND 4090
),
study_pickups AS (SELECT * FROM city_pickups WHERE year(pickup_ts) BETWEEN 2009 AND 2012)
