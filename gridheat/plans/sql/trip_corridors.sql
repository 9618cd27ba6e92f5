WITH $trip_ends,
-- A line meets a cell's interior if it has corners of the cell strictly on both sides.
visits AS (
  SELECT cx, cy, (cx, cy) <> (a.x, a.y) AND (cx, cy) <> (b.x, b.y) AS passes
  FROM trip_ends AS a JOIN trip_ends AS b ON a.trip = b.trip AND b.is_dropoff AND NOT a.is_dropoff,
       unnest(generate_series(least(a.x, b.x), greatest(a.x, b.x))) AS i(cx),
       unnest(generate_series(least(a.y, b.y), greatest(a.y, b.y))) AS j(cy)
  WHERE 2 * abs((b.x - a.x) * (cy - a.y) - (b.y - a.y) * (cx - a.x)) < greatest(abs(b.x - a.x) + abs(b.y - a.y), 1)
)
SELECT cx::INTEGER AS x, cy::INTEGER AS y, count(*) AS n_trips, count(*) FILTER (passes) AS n_through
FROM visits GROUP BY ALL
