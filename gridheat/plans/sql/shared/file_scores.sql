$trips,
events AS (SELECT source_file AS g, 1 AS weight, $month_grid FROM pickups),
$scores
