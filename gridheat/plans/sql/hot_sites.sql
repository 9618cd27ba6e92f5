WITH $trips, $sites
SELECT rectangle, count(*) AS no_of_points FROM boxes JOIN points ON $inside GROUP BY rectangle
