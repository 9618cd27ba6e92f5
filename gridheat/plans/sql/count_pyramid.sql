WITH $trips,
finest AS (
  SELECT floor(lon / 1e-3) AS i, floor(lat / 1e-3) AS j, count(*) AS n
  FROM points WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY ALL
)
SELECT zoom::INTEGER AS zoom, floor(i / 2 ** zoom)::INTEGER AS x, floor(j / 2 ** zoom)::INTEGER AS y,
       sum(n)::BIGINT AS n_points, max(n) AS peak_points
FROM finest, range(11) AS zooms(zoom) GROUP BY ALL
