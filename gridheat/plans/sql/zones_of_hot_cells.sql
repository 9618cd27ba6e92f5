WITH $folded_scores, $zones,
centres AS (SELECT pos, x, y, z, (x + 5e-1) * 1e-2 AS lon, (y + 5e-1) * 1e-2 AS lat FROM ranked WHERE pos <= 50)
SELECT pos, x, y, z, zone_id FROM centres LEFT JOIN boxes ON $inside
