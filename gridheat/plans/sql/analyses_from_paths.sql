(
  WITH $zone_counts
  SELECT 'zones' AS analysis, pos, rectangle, no_of_points FROM zone_counts
)
UNION ALL BY NAME
(
  WITH $folded_scores
  SELECT 'cells' AS analysis, pos, x, y, z FROM ranked
)
