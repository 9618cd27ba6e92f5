WITH $folded_scores
SELECT trip_id, pos, x, y, z
FROM pickups JOIN ranked ON x = floor(lon / 1e-2) AND y = floor(lat / 1e-2) AND z = day(pickup_ts)
WHERE pos <= 50
