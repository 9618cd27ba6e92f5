WITH $city_pickups,
counts AS (
  SELECT x, y, (year(pickup_ts) - 2009) * 12 + month(pickup_ts) - 1 AS m, count(*) AS n
  FROM study_pickups GROUP BY ALL
),
series AS (
  SELECT x, y, m, coalesce(n, 0) AS c
  FROM (SELECT DISTINCT x, y FROM counts) CROSS JOIN range(48) AS months(m) LEFT JOIN counts USING (x, y, m)
),
pairs AS (
  SELECT x, y, sum(sign(b.c - a.c))::INTEGER AS s, median((b.c - a.c) / (b.m - a.m)) AS slope
  FROM series AS a JOIN series AS b USING (x, y) WHERE a.m < b.m GROUP BY ALL
),
variances AS (
  SELECT x, y, (48 * 47 * 101 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
  FROM (SELECT x, y, c, count(*) AS t FROM series GROUP BY ALL) GROUP BY ALL
)
SELECT x, y, s, if(s = 0, 0, (s - sign(s)) / sqrt(v)) AS trend_z, slope,
       CASE WHEN trend_z > 1.96 THEN 'rising' WHEN trend_z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM pairs JOIN variances USING (x, y)
