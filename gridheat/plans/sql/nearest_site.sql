WITH $trips, $sites,
gaps AS (
  SELECT trip_id, site_id, greatest(x1 - lon, 0, lon - x2) AS dx, greatest(y1 - lat, 0, lat - y2) AS dy,
         dx * dx + dy * dy AS s
  FROM points JOIN boxes ON lon BETWEEN x1 - 1e-3 AND x2 + 1e-3
)
SELECT trip_id, first(site_id ORDER BY s, site_id) AS site_id, sqrt(min(s)) AS distance
FROM gaps WHERE s <= 2.5e-7 GROUP BY trip_id
