WITH $folded_scores, $zones
SELECT 'points' AS stage, count(*) AS n_rows, NULL::BIGINT AS total FROM points
UNION ALL SELECT 'zones', count(x1), NULL FROM bounded
UNION ALL SELECT 'pairs', count(*), NULL FROM boxes JOIN points ON $inside
UNION ALL SELECT 'cells', count(*), NULL FROM pickups
UNION ALL SELECT 'cube', count(*), coalesce(sum(n_points), 0)::BIGINT FROM cube
UNION ALL SELECT 'neighborhoods', count(*), coalesce(sum(w), 0)::BIGINT FROM blocks
UNION ALL SELECT 'ranking', count(*), NULL FROM ranked
