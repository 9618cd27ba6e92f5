$trips,
events AS (SELECT 0 AS g, 1 AS weight, $month_grid FROM pickups),
$scores
