$trips, $zones,
zone_counts AS (
  SELECT row_number() OVER (ORDER BY rectangle) AS pos, rectangle, count(*) AS no_of_points
  FROM boxes JOIN points ON $inside
  GROUP BY rectangle
)
