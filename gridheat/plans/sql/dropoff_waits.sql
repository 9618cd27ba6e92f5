WITH $trip_ends,
events AS (SELECT * FROM trip_ends WHERE year(ts) BETWEEN 2009 AND 2012),
waits AS (
  SELECT d.x, d.y, hour(d.ts)::INTEGER AS hour_of_day, date_diff('second', d.ts, p.ts) AS wait
  FROM (FROM events WHERE is_dropoff) AS d
  ASOF LEFT JOIN (FROM events WHERE NOT is_dropoff) AS p ON d.x = p.x AND d.y = p.y AND d.ts < p.ts
)
SELECT x, y, hour_of_day, count(*) AS n_dropoffs, count(wait) AS n_waits,
       list(wait ORDER BY wait NULLS LAST)[(n_waits + 1) // 2] AS median_wait,
       list(wait ORDER BY wait NULLS LAST)[(9 * n_waits + 9) // 10] AS p90_wait
FROM waits GROUP BY x, y, hour_of_day
