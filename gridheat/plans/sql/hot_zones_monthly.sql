WITH $trips, $zones
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY rectangle) AS pos,
       rectangle, count(*) AS no_of_points
FROM boxes JOIN points ON $inside
GROUP BY source_file, rectangle
